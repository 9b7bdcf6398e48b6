"""SQL expressions that find and replace text spans. Offsets are 0-based code points, and ends are exclusive.

Running time is close to linear in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from racetrace.functions.expressions import let, literal

_SCAN_BLOCK_SIZE = 128


def find_match_spans(text: str, pattern: str) -> str:
    """Return SQL for the ``start``, ``end`` and ``value`` of each leftmost non-overlapping match (must be non-empty)."""
    gaps = f"slice(split({text}, {literal(pattern)}), 1, size(found))"
    offset_deltas = f"zip_with({gaps}, found, (gap, m) -> length(gap) + length(m))"
    span = "named_struct('start', e - length(m), 'end', e, 'value', m)"
    spans = (
        f"zip_with(found, {_prefix_scan(offset_deltas, '{} + {}')}, (m, e) -> {span})"
    )
    return let("found", f"regexp_extract_all({text}, {literal(pattern)}, 0)", spans)


def replace_spans(text: str, spans: str) -> str:
    """Return SQL that substitutes each span's ``replacement``. Overlapping spans merge and use the first one's."""
    return _substitute_spans(
        text, spans, "if(cut.start < reach[i], '', cut.span.replacement)"
    )


def blank_spans(text: str, spans: str) -> str:
    """Return SQL that replaces every character in a span with a space, preserving offsets."""
    return _substitute_spans(
        text, spans, "space(cut.span.end - greatest(cut.start, reach[i]))"
    )


def _substitute_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each span with ``replacement``, which may reference ``cut`` and ``reach[i]`` (max end of prior spans)."""

    def slice_text(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so it allows random access. Prepend a byte order mark because the decoder strips one.
        return f"decode(X'0000FEFF' || substring(wide, 4 * {start} + 1, 4 * greatest({end} - {start}, 0)), 'UTF-32')"

    segments = f"array_join(transform(cuts, (cut, i) -> {slice_text('reach[i]', 'cut.start')} || {replacement}), '')"
    suffix = slice_text("element_at(reach, -1)", f"length({text})")
    result = let("wide", f"encode({text}, 'UTF-32')", f"{segments} || {suffix}")
    result = let(
        "reach",
        f"array(0) || {_prefix_scan('cuts.span.end', 'greatest({}, {})')}",
        result,
    )
    sort_key = "named_struct('start', s.start, 'longest', -s.end, 'span', s)"
    return let("cuts", f"sort_array(transform({spans}, s -> {sort_key}))", result)


def _prefix_scan(values: str, op_template: str) -> str:
    """Return SQL for the inclusive prefix scan of an integer array under an associative operator with identity 0.

    Appending to an array copies it, so values are scanned in blocks, each starting from the total of earlier blocks.
    """

    def scan(items: str, initial: str) -> str:
        next_total = op_template.format("element_at(so_far, -1)", "item")
        return f"aggregate({items}, array({initial}), (so_far, item) -> array_append(so_far, {next_total}))"

    block_starts = f"sequence(1, greatest(size(items), 1), {_SCAN_BLOCK_SIZE})"
    block_totals = f"transform(blocks, block -> aggregate(block, 0, (total, item) -> {op_template.format('total', 'item')}))"
    result = f"flatten(transform(blocks, (block, n) -> slice({scan('block', 'bases[n]')}, 2, size(block))))"
    result = let("bases", scan(block_totals, "0"), result)
    result = let(
        "blocks",
        f"transform({block_starts}, first -> slice(items, first, {_SCAN_BLOCK_SIZE}))",
        result,
    )
    return let("items", values, result)
