"""Schema definitions for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSchema:
    """A table's name and column types. `optional` maps columns that may be missing to their default values."""

    name: str
    columns: Mapping[str, str]
    optional: Mapping[str, object] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def location(self, folder: str) -> str:
        """Return the table's Parquet path under `folder`, which may be a single file or a directory."""
        return f"{folder}/{self.name}.parquet"

    def partition(self, folder: str) -> str:
        """Return the table's partition path under a folder written as part of a multi-folder batch."""
        return f"{folder}/table={self.name}"


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the same data type."""
    return dict.fromkeys(names, data_type)


# An edge is a pair of consecutive stops in one direction of a route.
EDGE_KEY = ("route_id", "direction_id", "origin_stop_id", "dest_stop_id")

WEATHER_MEASURES = ("temperature", "precipitation", "snow_depth", "wind_speed")
EVENT_MEASURES = ("temp_c", "wind_ms", "visibility_km")

# Default values for weather columns that are missing from the stop events.
DEFAULT_WEATHER = {
    "state": "clear",
    "temp_c": 10.0,
    "wind_ms": 3.0,
    "visibility_km": 8.0,
    "is_rain": 0,
    "is_snow": 0,
}
EVENT_WEATHER = tuple(DEFAULT_WEATHER)

REPORTED_DELAYS = (
    "actual_arrival_delay",
    "arrival_uncertainty",
    "actual_departure_delay",
    "departure_uncertainty",
)
STOP_RECORD_COLUMNS = {
    "trip_id": "string",
    "stop_sequence": "int",
    "stop_id": "string",
    **columns_of_type("int", *REPORTED_DELAYS),
    "feed_epoch": "bigint",
}

_STOP_TIME_EVENT_TYPE = "struct<delay:int,uncertainty:int>"
_STOP_TIME_UPDATE_TYPE = f"struct<stop_sequence:int,stop_id:string,arrival:{_STOP_TIME_EVENT_TYPE},departure:{_STOP_TIME_EVENT_TYPE}>"
_TRIP_UPDATE_TYPE = (
    f"struct<trip_id:string,stop_time_updates:array<{_STOP_TIME_UPDATE_TYPE}>>"
)
ENTITIES_TYPE = f"array<struct<entity_id:string,trip_update:{_TRIP_UPDATE_TYPE}>>"

RAW_FILES = TableSchema("raw_files", {"file_path": "string", "file_bytes": "binary"})
TRAINING_FILES = TableSchema("training_files", RAW_FILES.columns)

FEED_SNAPSHOTS = TableSchema(
    "feed_snapshots",
    {
        **columns_of_type("string", "snapshot_path", "feed"),
        "feed_date": "date",
        "landed_at": "timestamp_ntz",
        "is_corrupt": "boolean",
        "feed_epoch": "bigint",
        "entities": ENTITIES_TYPE,
    },
)

DELAY_LOG = TableSchema("delay_log", {"event_time": "string", **STOP_RECORD_COLUMNS})

DAILY_TRIPS = TableSchema(
    "daily_trips",
    {
        "feed_date": "date",
        **columns_of_type("string", "trip_id", "route_id", "direction_id"),
    },
)

DAILY_ROUTES = TableSchema(
    "daily_routes",
    {
        "feed_date": "date",
        "line_no": "bigint",
        **columns_of_type("string", "route_id", "route_short_name", "route_type"),
    },
)

DAILY_STOP_TIMES = TableSchema(
    "daily_stop_times",
    {
        "feed_date": "date",
        **columns_of_type("string", "trip_id", "stop_sequence", "stop_id"),
        **columns_of_type(
            "string", "arrival_time", "departure_time", "shape_dist_traveled"
        ),
    },
)

WEATHER_HOURS = TableSchema(
    "weather_hours",
    {"obs_date": "date", "hod": "int", **columns_of_type("double", *WEATHER_MEASURES)},
)

SKY_HOURS = TableSchema(
    "sky_hours",
    {
        "obs_date": "date",
        "hod": "int",
        **columns_of_type("double", "visibility_km", "cloud_cover"),
    },
)

STOP_EVENTS = TableSchema(
    "stop_events",
    {
        "event_no": "bigint",
        **columns_of_type("string", "trip_id", "stop_id", "event_time"),
        **columns_of_type("double", "arrival_delay_sec", "departure_delay_sec"),
        "state": "string",
        **columns_of_type("double", *EVENT_MEASURES),
        **columns_of_type("int", "is_rain", "is_snow"),
    },
    optional=DEFAULT_WEATHER,
)

TRIPS = TableSchema(
    "trips", columns_of_type("string", "trip_id", "route_id", "direction_id")
)

STOP_TIMES = TableSchema(
    "stop_times",
    {
        **columns_of_type("string", "trip_id", "stop_id"),
        "stop_sequence": "int",
        **columns_of_type("string", "arrival_time", "departure_time"),
    },
)

STOPS = TableSchema(
    "stops",
    {
        **columns_of_type("string", "stop_id", "stop_name"),
        **columns_of_type("double", "stop_lat", "stop_lon"),
        "line_no": "bigint",
    },
)

_OPTIONAL_REQUEST_COLUMNS = {
    **columns_of_type("int", "is_rain", "is_snow", "is_rush", "dow", "is_weekend"),
    **columns_of_type("double", "origin_departure_delay_sec", "headway_min"),
}
JOURNEY_REQUESTS = TableSchema(
    "journey_requests",
    {
        "request_id": "bigint",
        **columns_of_type("string", "route_id", "origin_stop_id", "dest_stop_id"),
        "departure_hour": "int",
        "state": "string",
        **columns_of_type("double", *EVENT_MEASURES),
        **_OPTIONAL_REQUEST_COLUMNS,
    },
    optional=dict.fromkeys(_OPTIONAL_REQUEST_COLUMNS),
)
