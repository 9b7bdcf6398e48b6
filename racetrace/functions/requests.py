"""Building feed requests such as ``position?session_key=7`` and taking them apart."""

from __future__ import annotations

import re
from string import Formatter

from racetrace.functions.expressions import literal, quoted
from racetrace.functions.text import render_template, label


def get_placeholder_names(template: str) -> list[str]:
    """Return the names of the ``{column}`` placeholders in a template."""
    return [
        column for _, column, _, _ in Formatter().parse(template) if column is not None
    ]


def render_request(template: str) -> str:
    """Replace each ``{column}`` in the template with its URL-encoded value; null if any value is null."""
    return render_template(
        template,
        **{
            name: f"url_encode({label(quoted(name))})"
            for name in get_placeholder_names(template)
        },
    )


def extract_request_key(request: str, template: str) -> str:
    """Extract the integer parameter from a request matching a single-parameter template; null if it does not match."""
    prefix, suffix = (re.escape(text) for text in re.split(r"\{\w+\}", template))
    pattern = rf"\A{prefix}(0|-?[1-9]\d*){suffix}\z"
    return f"try_cast(regexp_extract({request}, {literal(pattern)}) AS BIGINT)"


def extract_resource_name(request: str) -> str:
    """Return the part of a request before its query string."""
    return f"substring_index({request}, '?', 1)"
