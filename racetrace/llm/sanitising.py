"""Information-theoretic sanitisation (Sánchez and Batet, "C-sanitized", 2016).

Masking a protected entity is not enough when it can be inferred from the surrounding words. An entity ``c`` has
information content ``IC(c) = -log p(c)``, of which a term ``t`` reveals ``PMI(c; t) = log(p(c, t) / (p(c) p(t)))``.
The probabilities are relative document frequencies. The ratio ``PMI / IC`` is the term's *disclosure*: 1 for a term
that never occurs without the entity, and 0 for one that is independent of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from racetrace.functions.expressions import let, literal, alias_exprs, quoted
from racetrace.llm.disclosure import (
    DOCUMENT_SET_FINGERPRINT,
    DisclosureThreshold,
    compute_entity_frequency_ranges,
)
from racetrace.llm.entities import PII_ENTITY_KINDS, EntityKind, find_entity_spans
from racetrace.llm.frames import pack_passthrough_columns, stored
from racetrace.llm.spans import blank_spans, find_match_spans, replace_spans

REDACTION_MARKER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"


def stem(term: str) -> str:
    """Return SQL that generalises a term to its first three characters plus ``*``, or null if it is too short."""
    return f"if(length({term}) > 3, substr({term}, 1, 3) || '*', NULL)"


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entity kinds to protect and the disclosure threshold for related terms.

    A term discloses an entity if its disclosure is at least ``max_disclosure``, even if they co-occur in only one
    text, as is common for personal data. Counts cannot distinguish a rare name from another rare word in that text,
    so both are replaced. ``generalise`` maps the SQL expression for a lower-case term to one for a broader label,
    which must not itself be a term, or for null if there is none.

    By default, a term is replaced only in documents that mention an entity it discloses. With ``everywhere`` it is
    replaced in all documents. This also protects entities that are only implied, but modifies texts without entities
    and shuffles every text.
    """

    kinds: Sequence[EntityKind] = PII_ENTITY_KINDS
    max_disclosure: float = 0.9
    generalise: Callable[[str], str] = stem
    everywhere: bool = False


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Mask the protected entities in ``text`` and the terms that disclose them, and add the replaced ``spans``.

    A term is replaced by its generalisation, or by ``REDACTION_MARKER`` if it has none or the generalisation also
    discloses an entity. Each span has a ``kind``, ``start`` and ``end`` offsets in the original text, and a
    ``replacement``. Entity spans come first, ordered by kind and start, followed by spans of kind ``term``. A term
    inside an entity is masked as part of that entity.

    Null texts stay null, and null and empty texts have no spans. Texts are not truncated. Every row is returned
    regardless of its id, and each duplicate of a text counts as a document. The disclosure threshold is inclusive.
    Empty input gives empty output.
    """
    rows = pack_passthrough_columns(docs, ["spans"]).selectExpr(
        "row", f"{find_entity_spans('row.text', policy.kinds)} AS entities"
    )
    is_candidate = "row.text IS NOT NULL" if policy.everywhere else "size(entities) > 0"
    candidate_rows = stored(
        rows.where(is_candidate).selectExpr(
            "*", "unhex(sha2(row.text, 256)) AS digest"
        ),
        "holders",
    )
    texts = candidate_rows.groupBy("digest").agg(
        *alias_exprs(
            copies="count(*)", text="first(row.text)", entities="first(entities)"
        )
    )
    mentions = _count_entity_mentions(texts)
    entity_texts = stored(
        texts.join(compute_entity_frequency_ranges(mentions), "digest"), "suspects"
    )
    candidate_terms = _count_candidate_terms(docs, entity_texts, policy)
    disclosing_terms = DisclosureThreshold(
        policy.max_disclosure, docs.count()
    ).revealing_terms(mentions, candidate_terms)
    term_spans = _find_disclosing_term_spans(
        texts if policy.everywhere else entity_texts, disclosing_terms, policy
    )

    entity_spans_expr = _build_replacement_spans(
        "entities", "s.kind", "'[' || upper(s.kind) || ']'"
    )
    # Span arrays compress very well on disk, so force a sort-merge join to avoid a size-based broadcast.
    sanitised = (
        candidate_rows.join(term_spans.hint("merge"), "digest", "left")
        .selectExpr("row", f"{entity_spans_expr} || coalesce(terms, array()) AS spans")
        .selectExpr("row", "spans", f"{replace_spans('row.text', 'spans')} AS text")
    )
    unchanged = rows.where(f"NOT {is_candidate}").selectExpr(
        "row", "array() AS spans", "row.text"
    )
    columns = [
        "text" if name.lower() == "text" else f"row.{quoted(name)}"
        for name in docs.drop("spans").columns
    ]
    return sanitised.union(unchanged).selectExpr(*columns, "spans")


def _count_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return the entities of each distinct text with their document frequencies.

    Entities that occur in exactly the same texts have identical statistics, so only one representative is kept.
    """
    entity_keys = (
        "array_distinct(transform(entities, s -> s.kind || ':' || lower(s.value)))"
    )
    mentions = stored(
        texts.selectExpr("digest", "copies", f"explode({entity_keys}) AS entity"),
        "mentions",
    )
    entity_counts = (
        mentions.groupBy("entity")
        .agg(*alias_exprs(entity_docs="sum(copies)", holders=DOCUMENT_SET_FINGERPRINT))
        .groupBy("holders", "entity_docs")
        .agg(*alias_exprs(entity="min(entity)"))
    )
    return stored(
        mentions.join(stored(entity_counts.drop("holders"), "entities"), "entity"),
        "mentions",
    )


def _count_candidate_terms(
    docs: DataFrame, entity_texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the distinct terms and generalisations of each of ``entity_texts`` with their document frequencies."""

    def extract_terms(text: str) -> str:
        words = (
            f"array_distinct(regexp_extract_all({text}, {literal(_TERM_PATTERN)}, 0))"
        )
        generalisations = f"array_compact(array_distinct(transform(terms, term -> {policy.generalise('term')})))"
        return let(
            "terms",
            f"array_distinct(transform({words}, word -> lower(word)))",
            f"terms || {generalisations}",
        )

    term_counts = (
        docs.selectExpr(f"explode({extract_terms('text')}) AS term")
        .groupBy("term")
        .agg(*alias_exprs(term_docs="count(*)"))
    )
    # Masking an entity inside a word leaves a fragment, which may be a disclosing term absent from the original text.
    fragments = f"array_except({extract_terms(blank_spans('text', 'entities'))}, held)"
    passthrough_columns = entity_texts.drop("text", "entities", "copies").columns
    return (
        entity_texts.selectExpr("*", f"{extract_terms('text')} AS held")
        .selectExpr(
            *passthrough_columns,
            f"stack(2, copies, held, 0L, {fragments}) AS (copies, found)",
        )
        .selectExpr(*passthrough_columns, "copies", "explode(found) AS term")
        .join(stored(term_counts, "frequencies"), "term")
    )


def _find_disclosing_term_spans(
    texts: DataFrame, disclosing_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the spans of the ``terms`` to replace in each text, keyed by its ``digest``."""
    scope_keys = [] if policy.everywhere else ["digest"]
    disclosing_terms = stored(
        disclosing_terms.select(*scope_keys, "term").distinct(), "revealing"
    )
    replacements = (
        disclosing_terms.select("*", *alias_exprs(broader=policy.generalise("term")))
        .join(
            disclosing_terms.selectExpr(
                *scope_keys, "term AS broader", "true AS too_narrow"
            ),
            [*scope_keys, "broader"],
            "left",
        )
        .select(
            *scope_keys,
            "term",
            *alias_exprs(
                replacement=f"if(broader IS NULL OR too_narrow, {literal(REDACTION_MARKER)}, broader)"
            ),
        )
    )
    sorted_spans_expr = "sort_array(collect_list(struct(start, end, replacement)))"
    spans = (
        texts.selectExpr("digest", f"{blank_spans('text', 'entities')} AS text")
        .selectExpr("digest", f"inline({find_match_spans('text', _TERM_PATTERN)})")
        .selectExpr("digest", "start", "end", "lower(value) AS term")
        .join(replacements, [*scope_keys, "term"])
        .groupBy("digest")
        .agg(
            *alias_exprs(
                terms=_build_replacement_spans(
                    sorted_spans_expr, "'term'", "s.replacement"
                )
            )
        )
    )
    return stored(spans, "terms")


def _build_replacement_spans(spans: str, kind: str, replacement: str) -> str:
    fields = (
        f"'kind', {kind}, 'start', s.start, 'end', s.end, 'replacement', {replacement}"
    )
    return f"transform({spans}, s -> named_struct({fields}))"
