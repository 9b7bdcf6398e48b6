"""REST resources exposed by a timing feed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from racetrace import schemas
from racetrace.functions.json_values import extra_keys_field
from racetrace.functions.requests import get_placeholder_names

UNDECLARED = "undeclared"


@dataclass(frozen=True)
class Resource:
    """A request template, relative to a feed's base URL, and the schema of the records it returns."""

    template: str
    schema: StructType

    @property
    def name(self) -> str:
        """The template without its query string."""
        return self.template.partition("?")[0]

    @property
    def parameters(self) -> list[str]:
        """The names of the template's placeholders."""
        return get_placeholder_names(self.template)

    @property
    def prefix(self) -> str:
        """The prefix shared by all requests for this resource, regardless of parameter values."""
        path, separator, _ = self.template.partition("{")[0].partition("?")
        return path + separator

    def only(self, *fields: str) -> Resource:
        """Return a copy that parses only the given fields."""
        return replace(self, schema=schemas.select_fields(self.schema, *fields))

    def keeping_undeclared(self, declared_schema: StructType) -> Resource:
        """Return a copy that collects keys not in ``declared_schema`` as a JSON object in the ``UNDECLARED`` column."""
        return replace(
            self,
            schema=schemas.build_schema(
                *self.schema, extra_keys_field(UNDECLARED, declared_schema.names)
            ),
        )


MEETINGS = Resource("meetings?year={year}", schemas.MEETINGS)
SESSIONS = Resource("sessions?meeting_key={meeting_key}", schemas.SESSIONS)
POSITIONS = Resource("position?session_key={session_key}", schemas.POSITION_RECORD)
WEATHER = Resource("weather?meeting_key={meeting_key}", schemas.EXTENDED_WEATHER_RECORD)

# Maps each season table to its source resource and the fields that every feed is expected to send.
RESOURCES_BY_TABLE = {
    "meetings": (MEETINGS, schemas.MEETINGS),
    "sessions": (SESSIONS, schemas.SESSIONS),
    "positions": (POSITIONS, schemas.POSITION_RECORD),
    "weather": (WEATHER, schemas.WEATHER_RECORD),
}
