"""Readers and writers: the event log, the city file, zones, positions and mart tables."""

from geomarts.sources.cities import (
    CITY_FILE_SCHEMA,
    parse_cities,
    read_city_file,
    read_city_table,
    read_zones,
    validate_cities,
)
from geomarts.sources.events import (
    EVENT_KINDS,
    EVENT_SCHEMA,
    FLAT_COLUMNS,
    FLAT_SCHEMA,
    drop_incomplete,
    filter_event_types,
    flatten_events,
    flatten_messages,
    flatten_subscriptions,
    read_events,
    read_events_day,
    restrict_dates,
)
from geomarts.sources.positions import (
    PositionInputError,
    check_positions,
    positions_with_fallback,
    read_positions,
    usable_positions,
)
from geomarts.sources.tables import (
    latest_version,
    ledger_entries,
    ledger_record,
    path_exists,
    read_table,
    read_table_or,
    write_table,
)

__all__ = [
    "CITY_FILE_SCHEMA",
    "EVENT_KINDS",
    "EVENT_SCHEMA",
    "FLAT_COLUMNS",
    "FLAT_SCHEMA",
    "PositionInputError",
    "check_positions",
    "drop_incomplete",
    "filter_event_types",
    "flatten_messages",
    "flatten_subscriptions",
    "flatten_events",
    "latest_version",
    "ledger_entries",
    "ledger_record",
    "parse_cities",
    "path_exists",
    "positions_with_fallback",
    "read_city_file",
    "read_city_table",
    "read_events",
    "read_events_day",
    "read_positions",
    "read_table",
    "read_table_or",
    "read_zones",
    "restrict_dates",
    "usable_positions",
    "validate_cities",
    "write_table",
]
