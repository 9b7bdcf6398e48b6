"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Every shard owns many virtual nodes on a ring of 64-bit hashes. A key's home shard is the owner of the next node
clockwise. If that shard is full, the key overflows clockwise to the first shard with spare capacity.

All keys in an *arc*, the hash range that ends at a node, probe the same shards in the same order. Overflow can
therefore be assigned from one count per arc, regardless of the row count, and each row only needs its rank in its arc.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, shiftright, xxhash64

from racetrace.functions.expressions import let, alias_exprs, quoted
from racetrace.llm.frames import (
    pack_passthrough_columns,
    hash_bucket,
    stored,
    with_exclusive_prefix_sum,
)

# The ring is traversed in a single task and broadcast with at most three placements per node.
MAX_RING_NODES = 1 << 20

# aggregate() copies its accumulator at every step, so traverse the ring in chunks of this size, skipping idle nodes.
_STRETCH = 2048

_ADDED_COLUMNS = ("shard", "slot", "home_shard")
_OVERFLOW_ASSIGNMENT_SCHEMA = (
    "start: bigint, end: bigint, shard: int, first_slot: bigint"
)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in that shard (contiguous from 0) and its first-choice ``home_shard``.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. Without slack, shard sizes differ by
    at most one. With more slack or more virtual nodes, fewer rows are reassigned when rows or shards are added.

    Every row is assigned, and null keys are treated like any other key. Rows with the same key are ordered by their
    content and get separate slots. Empty input gives empty output.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or slack < 0
        or num_shards * virtual_nodes > MAX_RING_NODES
    ):
        raise ValueError(
            f"need 1 to {MAX_RING_NODES} ring nodes and a slack of at least 0"
        )
    spark = df.sparkSession
    ring = build_hash_ring(spark, num_shards, virtual_nodes)
    hashed_rows = pack_passthrough_columns(
        df, _ADDED_COLUMNS, f"xxhash64({quoted(key)}) AS position"
    )
    rows_with_arcs = _with_arcs(hashed_rows, ring, num_shards * virtual_nodes)
    arcs = stored(
        _fill_home_shards(
            ring, rows_with_arcs.groupBy("arc").count(), num_shards, slack
        ),
        "arcs",
    )

    # Order each arc by a hash of the row content, so that even a hot key is spread across all buckets.
    bucketed = rows_with_arcs.withColumn("tie", xxhash64(col("row").cast("string")))
    bucketed = bucketed.selectExpr("*", hash_bucket(spark, "tie"))
    return (
        with_exclusive_prefix_sum(
            bucketed, "rank", lit(1), ["arc"], ["tie", "position"]
        )
        .join(broadcast(_build_placements(arcs)), "arc")
        .where("rank >= first_rank AND rank < first_rank + count")
        .selectExpr(
            "row.*", "shard", "first_slot + rank - first_rank AS slot", "home_shard"
        )
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new directory. Within a shard, file name order follows slot order."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return one row per virtual node: the index of the ``arc`` ending at it, its ``node`` hash and ``home_shard``."""
    shard = f"int(id DIV {virtual_nodes})"
    replica = f"id % {virtual_nodes}"
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1)
    nodes = nodes.selectExpr(
        f"xxhash64({shard}, {replica}) AS node", f"{shard} AS home_shard"
    )
    return nodes.selectExpr(
        "row_number() OVER (ORDER BY node, home_shard) - 1 AS arc", "node", "home_shard"
    )


def _fill_home_shards(
    ring: DataFrame, arc_counts: DataFrame, num_shards: int, slack: float
) -> DataFrame:
    """Fill each shard with the keys of its own arcs, in ring order, up to its ``capacity``.

    Of an arc's ``load`` keys, ``settled`` fit in the home shard, starting at ``first_slot``. The rest join an overflow
    queue: ``queued`` is its running total through this arc and ``overflow`` is its overall size. ``room`` is the home
    shard's spare capacity for overflow keys.
    """
    balanced_capacity = (
        f"total DIV {num_shards} + int(home_shard < total % {num_shards})"
    )
    capacity = (
        f"ceil({1 + slack}D * total / {num_shards})" if slack else balanced_capacity
    )
    return (
        ring.join(arc_counts, "arc", "left")
        .selectExpr(
            "arc",
            "home_shard",
            "coalesce(count, 0) AS load",
            "coalesce(sum(count) OVER (), 0) AS total",
        )
        .selectExpr(
            "*",
            f"{capacity} AS capacity",
            "sum(load) OVER (PARTITION BY home_shard ORDER BY arc) - load AS first_slot",
        )
        .selectExpr(
            "*",
            "least(load, greatest(capacity - first_slot, 0)) AS settled",
            "greatest(capacity - sum(load) OVER (PARTITION BY home_shard), 0) AS room",
        )
        .selectExpr(
            "*",
            "sum(load - settled) OVER (ORDER BY arc) AS queued",
            "sum(load - settled) OVER () AS overflow",
        )
    )


def _assign_overflow(arcs: DataFrame) -> DataFrame:
    """Assign each range of the overflow queue (``start`` to ``end``) to a ``shard``, starting at ``first_slot``.

    Nodes are visited in ring order, and each dequeues as many keys as its shard has capacity for. Keys still queued
    after the last node wrap around for a second pass, so they probe every shard.
    """
    node_visits = arcs.selectExpr(
        "arc",
        "home_shard AS shard",
        "capacity",
        "room",
        "posexplode(array(queued, overflow)) AS (lap, queued)",
    )
    traversal = node_visits.agg(
        *alias_exprs(
            rooms="sort_array(collect_set(struct(shard, room))).room",
            stops="sort_array(collect_list(struct(lap, arc, shard, capacity, queued)) FILTER (WHERE room > 0))",
        )
    )

    def build_state(
        num_placed: str,
        spare_capacities: str,
        assignments: str = f"CAST(array() AS array<struct<{_OVERFLOW_ASSIGNMENT_SCHEMA}>>)",
    ) -> str:
        return f"named_struct('placed', {num_placed}, 'rooms', {spare_capacities}, 'intakes', {assignments})"

    spare_capacity = "walk.rooms[stop.shard]"
    assignment = f"""named_struct('start', walk.placed, 'end', walk.placed + taken,
                              'shard', stop.shard, 'first_slot', stop.capacity - {spare_capacity})"""
    updated_capacities = f"""slice(walk.rooms, 1, stop.shard) || array({spare_capacity} - taken)
                     || slice(walk.rooms, stop.shard + 2, size(rooms))"""
    state_after_assignment = build_state(
        "walk.placed + taken",
        updated_capacities,
        f"array_append(walk.intakes, {assignment})",
    )
    state_after_node = let(
        "taken",
        f"least(stop.queued - walk.placed, {spare_capacity})",
        f"if(taken = 0, walk, {state_after_assignment})",
    )
    state_after_chunk = f"""aggregate(
        filter(slice(stops, first, {_STRETCH}), stop -> stop.queued > so_far.placed AND so_far.rooms[stop.shard] > 0),
        {build_state("so_far.placed", "so_far.rooms")},
        (walk, stop) -> {state_after_node},
        walk -> {build_state("walk.placed", "walk.rooms", "so_far.intakes || walk.intakes")})"""
    chunk_starts = f"sequence(1, greatest(size(stops), 1), {_STRETCH})"
    final_state = f"aggregate({chunk_starts}, {build_state('0L', 'rooms')}, (so_far, first) -> {state_after_chunk})"
    return traversal.selectExpr(f"inline({final_state}.intakes)")


def _build_placements(arcs: DataFrame) -> DataFrame:
    """Map ``count`` keys of an ``arc``, starting at ``first_rank``, to a ``shard``, starting at ``first_slot``."""
    home_placements = arcs.where("settled > 0").selectExpr(
        "arc",
        "0L AS first_rank",
        "settled AS count",
        "home_shard AS shard",
        "first_slot",
    )
    source_ranges = arcs.where("load > settled").selectExpr(
        "queued - load + settled AS start", "struct(arc, load, queued AS end) AS origin"
    )
    target_ranges = _assign_overflow(arcs).selectExpr("start", "struct(*) AS target")
    # Split the overflow queue wherever the source arc or the target node changes.
    overflow_placements = (
        source_ranges.unionByName(target_ranges, allowMissingColumns=True)
        .selectExpr(
            "start",
            *(
                f"last({side}, true) OVER (ORDER BY start) AS {side}"
                for side in ("origin", "target")
            ),
        )
        .distinct()
        .selectExpr(
            "origin.arc",
            "origin.load - (origin.end - start) AS first_rank",
            "least(origin.end, target.end) - start AS count",
            "target.shard",
            "target.first_slot + start - target.start AS first_slot",
        )
    )
    return home_placements.unionByName(overflow_placements)


def _with_arcs(hashed_rows: DataFrame, ring: DataFrame, num_nodes: int) -> DataFrame:
    """Look up each position's arc with a binned range join: an equi-join on cells that each overlap few arcs."""
    min_hash, max_hash = -(1 << 63), (1 << 63) - 1
    shift = 64 - num_nodes.bit_length()
    arc_ranges = ring.selectExpr(
        "arc",
        "home_shard",
        f"coalesce(lag(node) OVER (ORDER BY arc) + 1, {min_hash}L) AS low",
        "node AS high",
    )
    wraparound_range = ring.selectExpr(
        "0", "min_by(home_shard, arc)", "max(node) + 1", f"{max_hash}L"
    )
    cells = arc_ranges.union(wraparound_range).selectExpr(
        "*",
        f"explode(sequence(shiftright(low, {shift}), shiftright(high, {shift}))) AS cell",
    )
    return (
        hashed_rows.withColumn("cell", shiftright("position", shift))
        .join(broadcast(cells), "cell")
        .where("position BETWEEN low AND high")
        .drop("cell", "low", "high")
    )
