"""DuckDB SQL reference implementations of the plans, used to validate the Spark code independently.

The queries favour readability over performance. Each lives in a file named after its plan, and can use
the relations in ``shared_relations.sql`` and the macros below.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_RELATIONS_PATH = _SQL_DIR / "shared_relations.sql"

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"

# "$instant(date)" parses an ISO-8601 string. The other macros extract a field from the JSON column "record".
_MACROS = {
    "instant": f"CASE WHEN regexp_full_match(@, '{_ISO_TIMESTAMP_PATTERN}') AND @ NOT LIKE '0000%' "
    "THEN make_timestamp(epoch_us(try_cast(@ AS TIMESTAMPTZ))) END",
    "integer": "CASE WHEN json_type(record, '$.@') IN ('BIGINT', 'UBIGINT') "
    "THEN try_cast(record ->> '$.@' AS BIGINT) END",
    "number": "CASE WHEN json_type(record, '$.@') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN try_cast(record ->> '$.@' AS DOUBLE) END",
    "text": "CASE WHEN json_type(record, '$.@') = 'VARCHAR' THEN record ->> '$.@' END",
}


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Load a directory's SQL statements by name, expanded to run against views named after the tables."""
    paths = sorted(set(sql_dir.glob("*.sql")) - {_SHARED_RELATIONS_PATH})
    return {path.stem: expand_query(path.read_text(encoding="utf-8")) for path in paths}


def expand_query(query: str) -> str:
    """Prepend the shared relations to a query and expand its macros."""
    statement = f"{_SHARED_RELATIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    return re.sub(
        r"\$(\w+)\((\w+)\)",
        lambda match: _MACROS[match[1]].replace("@", match[2]),
        statement,
    )
