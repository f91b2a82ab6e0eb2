"""Map device topics to routes and output message keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when

TEMPERATURE_ROUTE = "temperature"
METER_ROUTE = "meter"
UNROUTED = "unrouted"


@dataclass(frozen=True)
class Routing:
    """Routing rules for device topics. Matching is case-sensitive and does not trim whitespace."""

    # The gateway's topic names, and the key shared by all meter messages.
    temperature_prefix: str = "zigbee2mqtt/temp"
    meter_prefix: str = "zigbee2mqtt/linky"
    room_pattern: str = r"zigbee2mqtt/temp_([^.]+)\."
    meter_key: str = "linky"

    def route(self, topic: Column) -> Column:
        """Return the first route whose prefix matches, else `UNROUTED`. A null topic gives null."""
        return (
            when(topic.startswith(self.temperature_prefix), TEMPERATURE_ROUTE)
            .when(topic.startswith(self.meter_prefix), METER_ROUTE)
            .when(topic.isNotNull(), UNROUTED)
        )

    def feed_key(self, topic: Column) -> Column:
        """Return a thermometer's room or the shared meter key, or null if neither applies."""
        route = self.route(topic)
        room = nullif(regexp_extract(topic, self.room_pattern, 1), lit(""))
        return when(route == TEMPERATURE_ROUTE, room).when(
            route == METER_ROUTE, self.meter_key
        )


DEFAULT_ROUTING = Routing()
