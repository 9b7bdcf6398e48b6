"""Find the terms in a text that disclose one of its entities, without a full cross join of terms and entities.

Disclosure increases with the number of documents in which a term and an entity co-occur. That count is bounded below
by the text's number of copies and above by the entity's document frequency, which decides most terms. For the rest,
co-occurrences are counted exactly, in one of two ways:

* In a text with few recurring entities, the entities are joined directly with the terms.
* In a *crowded* text (one with many, such as a directory), that join would explode. Entities that occur in the same
  set of crowded texts are grouped into an equivalence *class*, as are terms, and only the classes are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.frames import stored

# A text is crowded if at least this many of its entities also occur elsewhere. Affects performance only, not results.
CROWD = 16

# Order-independent 128-bit fingerprint of the set of texts in a group, ignoring rows with zero copies.
DOCUMENT_SET_FINGERPRINT = """struct(bit_xor(xxhash64(digest)) FILTER (WHERE copies > 0) AS low,
                    bit_xor(xxhash64(1, digest)) FILTER (WHERE copies > 0) AS high)"""

_ENTITY = ["entity", "entity_docs"]
_TERM = ["term", "term_docs"]
_CLASSES = ["entity_class", "term_class"]


@dataclass(frozen=True)
class DisclosureThreshold:
    """The minimum fraction of an entity's information content that a term must reveal to disclose it.

    ``documents`` is the number of documents in the corpus.
    """

    threshold: float
    documents: int

    def revealing_terms(self, mentions: DataFrame, text_terms: DataFrame) -> DataFrame:
        """Return the (``digest``, ``term``) pairs whose term discloses an entity in that text. May contain duplicates.

        Args:
            mentions: One row per text and entity: ``digest``, ``copies``, ``entity`` and ``entity_docs``, the
                entity's document frequency.
            text_terms: One row per text and term: ``digest``, ``copies``, ``term``, ``term_docs`` and the columns from
                :func:`compute_entity_frequency_ranges`. Rows with 0 copies are evaluated but do not add to the counts.
        """
        # The tolerance prevents rounding errors from pruning a term that is exactly at the threshold.
        candidates = text_terms.where(
            f"term_docs <= {self._reach('commonest', 'commonest')} * 1.000001D"
        )
        flagged = stored(
            candidates.select(
                "*", *alias_exprs(is_sure=self._discloses("rarest", "copies"))
            ),
            "uses",
        )
        confirmed = flagged.where("is_sure").select("digest", "term")

        terms = flagged.where("recurring > 0")
        entities = mentions.where("entity_docs > copies")
        pairs = terms.where(f"recurring < {CROWD}").join(
            entities.select("digest", *_ENTITY), "digest"
        )
        pair_counts = pairs.groupBy(*_ENTITY, *_TERM).agg(
            *alias_exprs(joint_docs="sum(copies)")
        )
        crowded = terms.where(f"recurring >= {CROWD}")
        if crowded.isEmpty():
            disclosing = stored(pair_counts.where(self._discloses()), "pairs")
        else:
            disclosing, crowded_matches = self._with_crowds(
                pair_counts, entities.join(crowded, "digest", "left_semi"), crowded
            )
            confirmed = confirmed.union(crowded_matches)
        return confirmed.union(
            pairs.join(disclosing, ["entity", "term"], "left_semi").select(
                "digest", "term"
            )
        )

    def _with_crowds(
        self, pair_counts: DataFrame, entities: DataFrame, terms: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add co-occurrences from crowded texts, and return the disclosing pairs and those texts' disclosing terms."""
        entity_classes = stored(
            entities.groupBy("entity").agg(
                *alias_exprs(entity_class=DOCUMENT_SET_FINGERPRINT)
            ),
            "classes",
        )
        term_classes = stored(
            terms.groupBy("term").agg(
                *alias_exprs(term_class=DOCUMENT_SET_FINGERPRINT)
            ),
            "classes",
        )
        terms = terms.join(term_classes, "term")
        entity_groups = entities.join(entity_classes, "entity").groupBy(
            "digest", "entity_class"
        )
        text_classes = terms.select("digest", "copies", "term_class").distinct()
        class_pairs = stored(
            text_classes.join(
                entity_groups.agg(*alias_exprs(entity_docs="min(entity_docs)")),
                "digest",
            ),
            "meetings",
        )
        class_counts = stored(
            class_pairs.groupBy(*_CLASSES).agg(*alias_exprs(crowd_docs="sum(copies)")),
            "shared",
        )

        with_classes = pair_counts.join(entity_classes, "entity", "left").join(
            term_classes, "term", "left"
        )
        discloses_overall = self._discloses(
            joint="joint_docs + coalesce(crowd_docs, 0)"
        )
        disclosing = stored(
            with_classes.join(class_counts, _CLASSES, "left").where(discloses_overall),
            "pairs",
        )
        by_pair = (
            disclosing.select(*_CLASSES, "term").distinct().join(class_pairs, _CLASSES)
        )

        # For pairs that co-occur only in crowded texts, test each term against the text's most easily disclosed entity class.
        easiest_expr = f"max_by(struct(entity_docs, crowd_docs), {self._reach('entity_docs', 'crowd_docs')})"
        by_class = (
            class_pairs.where(f"entity_docs < {self.documents}")
            .join(class_counts, _CLASSES)
            .groupBy("digest", "term_class")
            .agg(*alias_exprs(easiest=easiest_expr))
            .join(terms, ["digest", "term_class"])
            .where(self._discloses("easiest.entity_docs", "easiest.crowd_docs"))
        )
        return disclosing, by_pair.select("digest", "term").union(
            by_class.select("digest", "term")
        )

    def _discloses(
        self, entity_docs: str = "entity_docs", joint: str = "joint_docs"
    ) -> str:
        information = f"ln({self.documents} / {entity_docs})"
        return f"try_divide({information} + ln(({joint}) / term_docs), {information}) >= {self.threshold}"

    def _reach(self, entity_docs: str, joint: str) -> str:
        """Return SQL for the maximum document frequency at which a term still discloses the entity."""
        return f"{joint} * pow({self.documents} / {entity_docs}, 1 - {self.threshold}D)"


def compute_entity_frequency_ranges(mentions: DataFrame) -> DataFrame:
    """Return each text's minimum (``rarest``) and maximum (``commonest``) entity document frequency.

    ``recurring`` is the number of its entities that also occur in other texts.
    """
    return mentions.groupBy("digest").agg(
        *alias_exprs(
            rarest="min(entity_docs)",
            commonest="max(entity_docs)",
            recurring="count_if(entity_docs > copies)",
        )
    )
