"""Sources: raw trip exports, landed files and stored warehouse tables."""

from tripmart.sources.tables import (
    conform,
    raw_trips,
    read_landed,
    read_table,
    read_trip_export,
    table_path,
    trip_export,
    trip_feed,
)

__all__ = [
    "conform",
    "raw_trips",
    "read_landed",
    "read_table",
    "read_trip_export",
    "table_path",
    "trip_export",
    "trip_feed",
]
