"""Change detection for incremental refreshes of bucketed and partitioned tables.

A table is a stack of versions, called *layers*, and all current facts of a key are stored in a single layer. The latest
layer holds one *placement* per key: an index entry with the key's layer number and a fingerprint of its facts. A
refresh writes only the keys whose fingerprints changed. Their old facts remain on disk but are no longer referenced.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType, IntegerType

from racetrace.functions.expressions import literal, alias_exprs, quoted
from racetrace.operators.pruning import prune_by_keys
from racetrace.schemas import LONG
from racetrace.storage.versioned import FULL, REPLACE_KEYS, VersionStore
from racetrace.storage.workspace import materialize

LAYER_COLUMN = "layer_no"
# Fields of every placement, in addition to the key and any layout-specific columns.
PLACEMENT_FIELDS = {
    "_rows": LONG,
    "_checksum": DecimalType(38),
    LAYER_COLUMN: IntegerType(),
}


@dataclass(frozen=True)
class NewLayer:
    """The contents of the next layer to write.

    Attributes:
        facts: the rows to write.
        sizes: one row per key in ``facts``, with its ``_rows`` and ``_checksum``.
        number: the layer's index in the stack. It replaces any existing layers at or above this index.
        kept: the placements of all other keys, or None if there are no lower layers.
        since: the first version number this layer covers, if it replaces existing layers.
        changes_facts: whether any key is written or deleted.
    """

    facts: DataFrame
    sizes: DataFrame
    number: int = 0
    kept: DataFrame | None = None
    since: int | None = None
    changes_facts: bool = True

    @classmethod
    def of_all(cls, facts: DataFrame, key: str) -> NewLayer:
        """Build a base layer from all facts. A null key fails the job."""
        return cls(facts, materialize(_fingerprints(facts, key), "sizes"))

    @classmethod
    def of_changes(
        cls,
        facts: DataFrame,
        key: str,
        versions: VersionStore,
        stored_placements: DataFrame,
        affected_keys: DataFrame | None = None,
    ) -> NewLayer:
        """Build a delta layer by diffing ``facts`` against ``stored_placements``, compacting accumulated small layers.

        Args:
            affected_keys: a superset of the changed keys. If omitted, all facts are scanned, but not shuffled.
        """
        versions_to_compact = versions.worth_merging()
        layer_number = len(versions.current()) - len(versions_to_compact)
        lower_placements = stored_placements.where(f"{LAYER_COLUMN} < {layer_number}")
        unaffected_placements = stored_placements.limit(0)
        candidate_facts = facts
        if affected_keys is not None:
            keys_to_compact = stored_placements.where(
                f"{LAYER_COLUMN} >= {layer_number}"
            ).select(key)
            affected_keys = materialize(
                affected_keys.select(key).union(keys_to_compact).distinct(), "touched"
            )
            candidate_facts = _filter_by_keys(facts, affected_keys, key)
            unaffected_placements = lower_placements.join(
                affected_keys, key, "left_anti"
            )

        fingerprints = materialize(_fingerprints(candidate_facts, key), "fingerprints")
        sizes = materialize(
            fingerprints.join(lower_placements, fingerprints.columns, "left_anti"),
            "sizes",
        )
        unchanged_placements = materialize(
            unaffected_placements.unionByName(
                lower_placements.join(fingerprints, fingerprints.columns, "left_semi")
            ),
            "kept",
        )
        changes_facts = (
            not sizes.isEmpty()
            or unchanged_placements.count() < stored_placements.count()
        )
        since = versions_to_compact[0].since if versions_to_compact else None
        return cls(
            _filter_by_keys(facts, sizes, key),
            sizes,
            layer_number,
            unchanged_placements,
            since,
            changes_facts,
        )

    def row_count(self) -> int:
        """Return the number of fact rows in this layer."""
        return self.sizes.agg(F.sum("_rows")).first()[0] or 0

    def placements(self, new_placements: DataFrame) -> DataFrame:
        """Return the placements of all keys. ``new_placements`` is ``sizes`` plus the layout-specific columns."""
        new_placements = new_placements.withColumn(LAYER_COLUMN, lit(self.number))
        return (
            new_placements
            if self.kept is None
            else self.kept.unionByName(new_placements)
        )

    def writing(
        self, versions: VersionStore, tag: str | None = None
    ) -> AbstractContextManager[str]:
        """Return a context manager that yields the layer's folder and commits it if the block succeeds."""
        return versions.writing(REPLACE_KEYS if self.number else FULL, tag, self.since)


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames are equal on the columns of ``left``, ignoring order but counting duplicates."""
    combined = left.selectExpr("*", "1 AS _side").union(
        right.select(*left.columns, lit(-1))
    )
    return (
        combined.groupBy(*left.columns)
        .agg(*alias_exprs(_surplus="sum(_side)"))
        .where("_surplus != 0")
        .isEmpty()
    )


def _fingerprints(facts: DataFrame, key: str) -> DataFrame:
    # Spark's hash skips nulls, so include null flags to detect a value that moves to an adjacent column.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, facts.columns)
    )
    null_key_error = f"raise_error({literal(f'a row without {key} cannot be placed')})"
    return facts.groupBy(key).agg(
        *alias_exprs(
            _rows=f"IF({quoted(key)} IS NULL, {null_key_error}, count(*))",
            _checksum=f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28)))",
        )
    )


def _filter_by_keys(facts: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return (
        prune_by_keys(facts, keys, key)
        .join(keys, key, "left_semi")
        .select(*facts.columns)
    )
