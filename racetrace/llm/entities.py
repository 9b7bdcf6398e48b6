"""Regex-based detection of PII entities in text: e-mail and IP addresses, card and phone numbers, and names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from racetrace.functions.expressions import literal
from racetrace.llm.spans import find_match_spans


class EntityKind(NamedTuple):
    """An entity type, defined by a Java regex ``pattern`` and a SQL predicate ``valid`` on ``match.value``.

    ``hint`` is a cheaper regex used as a prefilter. It must match every text that contains such an entity.
    """

    name: str
    pattern: str
    valid: str = "true"
    hint: str = ""


_MATCH_DIGITS = "regexp_replace(match.value, '[^0-9]', '')"
# The Luhn checksum doubles every second digit from the right and replaces it with the digit sum of the result.
_LUHN_DIGITS = f"""transform(split(reverse({_MATCH_DIGITS}), ''),
                            (digit, at) -> if(at % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))"""
_PASSES_LUHN = (
    f"aggregate({_LUHN_DIGITS}, 0, (total, digit) -> total + int(digit)) % 10 = 0"
)
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# The possessive quantifiers and lookbehinds do not change what these patterns match. On long runs of letters or
# digits, they prevent stack overflows and avoid rescanning the run from every character.
PII_ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        f"forall(split(match.value, '[.]'), part -> part RLIKE '^{_OCTET_PATTERN}$')",
        r"\.[0-9]",
    ),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"if(length({_MATCH_DIGITS}) BETWEEN 13 AND 19, {_PASSES_LUHN}, false)",
        "[0-9]",
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_MATCH_DIGITS}) BETWEEN 9 AND 15",
        r"\+",
    ),
)


def build_keyword_entity_kind(kind: str, keywords: Iterable[str]) -> EntityKind:
    """Build an entity kind that matches the given words or phrases case-insensitively, as whole words."""
    alternation = (
        "|".join(map(re.escape, sorted(filter(None, keywords), key=len, reverse=True)))
        or "(?!)"
    )
    return EntityKind(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def find_entity_spans(text: str, kinds: Sequence[EntityKind]) -> str:
    """Return SQL for an array of entity spans (``kind``, ``start``, ``end``, ``value``), ordered by kind and start.

    Each kind is matched independently, so spans of different kinds may overlap. A null text has no spans.
    """

    def build_spans_expr(kind: EntityKind) -> str:
        matches = (
            f"filter({find_match_spans(text, kind.pattern)}, match -> {kind.valid})"
        )
        span = f"named_struct('kind', {literal(kind.name)}, 'start', s.start, 'end', s.end, 'value', s.value)"
        return f"if({text} RLIKE {literal(kind.hint)}, transform({matches}, s -> {span}), array())"

    return " || ".join(map(build_spans_expr, kinds))
