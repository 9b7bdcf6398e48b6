"""Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996), computed in SQL over many windows in parallel.

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. No deadline is missed,
so after any number of slots every source is less than one block away from its proportional share.

Although this rule is sequential, a window of slots can be scheduled without first scheduling the earlier ones:

1. The *backlog* at a slot, the number of blocks released before it and not yet served, depends only on the
   weights.
2. Only a source's latest block can still be pending. The capacity (``room``) for that block and all older pending
   blocks is the minimum backlog since its release.
3. The blocks with the latest deadlines stay pending, up to that capacity. This gives each window's exact initial state.

Sources with equal weights have the same release times and deadlines, so they are served round-robin from one
*queue*, and each slot only has to compare the queue heads.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from racetrace.functions.expressions import let, alias_exprs
from racetrace.llm.frames import stored
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import max_before
from racetrace.session import get_shuffle_partitions

WINDOW_SLOTS = 1024
# Within a window, a slot count multiplied by the sum of the parts must fit in 64 bits.
MAX_PERIOD = 1 << 50


def schedule_earliest_deadline_first(
    spark: SparkSession,
    parts: Sequence[int],
    num_slots: int,
    window_size: int = WINDOW_SLOTS,
) -> DataFrame:
    """Return the assigned ``source_no`` and that source's zero-based ``turn`` for each ``step`` in ``range(num_slots)``.

    Source ``n`` has weight ``parts[n] / sum(parts)``. Deadline ties go to the lower source number. Equal parts should
    be adjacent, so that they share a queue. ``window_size`` does not affect the result.
    """
    period = max(sum(parts), 1)
    if period > MAX_PERIOD or not 1 <= window_size <= 4 * WINDOW_SLOTS:
        raise ValueError(
            f"the parts may add up to {MAX_PERIOD}, and a window holds 1 to {4 * WINDOW_SLOTS} slots"
        )
    num_partitions = max(
        1, min(math.ceil(num_slots / window_size), get_shuffle_partitions(spark))
    )
    windows = spark.range(
        0, num_slots if parts else 0, window_size, num_partitions
    ).toDF("first")
    queue_heads = stored(
        windows.selectExpr(
            "first", f"inline({_queue_heads_sql(parts, period, window_size)})"
        ),
        "queues",
    )

    # A low-weight source's block may have been released many windows ago. Each window's minimum backlog covers only
    # one window of slots, so take the running minimum across windows.
    head = "struct(queue, source_no, members, part, block, lead, age, least(room, -earlier) AS room)"
    return (
        OrderedGroups.of(queue_heads, ["queue", "block"], ["first"])
        .over(earlier=max_before("-room"))
        .rows()
        .repartition(num_partitions, "first")
        .groupBy("first")
        .agg(*alias_exprs(heads=f"sort_array(collect_list({head}))"))
        .selectExpr(
            "first",
            f"posexplode({_window_schedule_sql(period, f'least({window_size}, {num_slots} - first)')}) AS (at, pick)",
        )
        .selectExpr("first + at AS step", "pick.source_no", "pick.turn")
    )


def _queue_heads_sql(parts: Sequence[int], period: int, window_size: int) -> str:
    """Build SQL for each queue's latest released ``block`` at slot ``first``, with that block's ``age`` and ``room``.

    ``lead`` is how far a source's proportional share has advanced into that block, where a full block is ``period``.
    """
    runs = (list(run) for _, run in groupby(enumerate(parts), lambda item: item[1]))
    queues_json = json.dumps(
        [
            {"source_no": run[0][0], "members": len(run), "part": run[0][1]}
            for run in runs
        ]
    )
    queues = f"from_json('{queues_json}', 'array<struct<source_no: int, members: bigint, part: bigint>>')"

    share = "CAST(first AS DECIMAL(19)) * q.part"
    lead = f"bigint(pmod({share} - 1, {period})) + 1"
    accumulate_backlog = f"(total, q) -> total + q.members * (pmod(ago * q.part - q.lead, {period}) / {period})"
    backlog = f"transform(sequence(0, {window_size - 1}), ago -> floor(aggregate(queues, 0.5D, {accumulate_backlog})))"
    age = "(q.lead + q.part - 1) DIV q.part"
    head = _named_struct_sql(
        queue="n",
        **{name: f"q.{name}" for name in ("source_no", "members", "part", "lead")},
        block=f"({share} - q.lead) DIV {period}",
        age=age,
        room=f"array_min(slice(backlog, 1, int(least({age}, {window_size}))))",
    )
    queue_with_lead = _named_struct_sql(
        source_no="q.source_no", members="q.members", part="q.part", lead=lead
    )
    heads = let("backlog", backlog, f"transform(queues, (q, n) -> {head})")
    return let("queues", f"transform({queues}, q -> {queue_with_lead})", heads)


def _initial_served_counts_sql(period: int) -> str:
    """Build SQL for the number of sources per queue whose latest block was served before the window starts."""
    priority = _named_struct_sql(
        deadline=_deadline_sql("0", period),
        queue="h.queue",
        members="h.members",
        age="h.age",
    )
    is_not_older = "h.age <= next.age"
    pending_count = f"least(next.members, array_min(zip_with(heads, so_far.room, (h, room) -> if({is_not_older}, room, NULL))))"
    next_state = _named_struct_sql(
        room=f"zip_with(heads, so_far.room, (h, room) -> room - if({is_not_older}, waiting, 0))",
        served="zip_with(heads, so_far.served, (h, served) -> served - if(h.queue = next.queue, waiting, 0))",
    )
    return f"""aggregate(sort_array(transform(heads, h -> {priority}), false),
                         {_named_struct_sql(room="heads.room", served="heads.members")},
                         (so_far, next) -> {let("waiting", pending_count, next_state)}).served"""


def _window_schedule_sql(period: int, num_slots_expr: str) -> str:
    """Build SQL that assigns a window's slots in order.

    Times are relative to the window's first slot, and block offsets to each queue's ``block``.
    """
    block_offset = "(served DIV h.members)"
    head = _named_struct_sql(
        deadline=_deadline_sql(block_offset, period),
        queue="h.queue",
        source_no="int(h.source_no + served % h.members)",
        turn=f"h.block + {block_offset}",
    )
    is_released = f"{block_offset} * {period} < h.lead + (slot + 1) * h.part"
    earliest_head = f"array_min(zip_with(heads, so_far.served, (h, served) -> if({is_released}, {head}, NULL)))"
    next_state = _named_struct_sql(
        served="zip_with(heads, so_far.served, (h, served) -> served + int(h.queue = pick.queue))",
        picks=f"array_append(so_far.picks, {_named_struct_sql(source_no='pick.source_no', turn='pick.turn')})",
    )
    empty_picks = "CAST(array() AS array<struct<source_no: int, turn: bigint>>)"
    return f"""aggregate(sequence(0, {num_slots_expr} - 1), {_named_struct_sql(served=_initial_served_counts_sql(period), picks=empty_picks)},
                         (so_far, slot) -> {let("pick", earliest_head, next_state)}).picks"""


def _deadline_sql(block_offset: str, period: int) -> str:
    return f"(({block_offset} + 1) * {period}L - h.lead + h.part - 1) DIV h.part"


def _named_struct_sql(**fields: str) -> str:
    return "named_struct({})".format(
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
    )
