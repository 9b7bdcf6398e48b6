"""String formatting, normalization and HTML escaping expressions."""

from __future__ import annotations

from string import Formatter

from racetrace.functions.expressions import literal

# Reserved HTML characters (the ampersand must come first), plus line breaks, which HTML parsers would normalize.
_HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def normalize_text(text: str) -> str:
    """Trim and lowercase text, for matching names that feeds format inconsistently."""
    return f"lower(trim({text}))"


def label(number: str) -> str:
    """Cast a number to a string. Always sort on the number, since strings sort lexicographically."""
    return f"CAST({number} AS STRING)"


def join_with_commas(array: str) -> str:
    """Join an array's elements with commas, rendering null elements as ``null``."""
    return f"array_join(CAST({array} AS ARRAY<STRING>), ',', 'null')"


def render_template(template: str, /, **values: str) -> str:
    """Replace each ``{name}`` in the template with the corresponding expression's value; null if any value is null."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(literal(text))
        if name is not None:
            parts.append(label(values[name]))
    return f"concat({', '.join(parts)})"


def escape_html(text: str) -> str:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = f"replace({text}, {literal(character)}, {literal(entity)})"
    return text


def unescape_html(text: str) -> str:
    """Reverse the escaping applied by :func:`escape_html`."""
    for character, entity in reversed(_HTML_ENTITIES.items()):
        text = f"replace({text}, {literal(entity)}, {literal(character)})"
    return text
