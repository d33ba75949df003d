"""Column-level building blocks: time parsing, label splitting and content keys."""

from tripmart.functions.keys import content_key, cutoff_key, time_key
from tripmart.functions.labels import label_name, label_state
from tripmart.functions.timestamps import parse_trip_time, time_text_form

__all__ = [
    "content_key",
    "cutoff_key",
    "time_key",
    "label_name",
    "label_state",
    "parse_trip_time",
    "time_text_form",
]
