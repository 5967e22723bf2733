"""Column expressions: parsing, validation and formatting of reading fields."""

from diskpulse.functions.fields import (
    failure_flag,
    is_decimal_number,
    is_integer_text,
    is_present,
    parse_reading_time,
    temperature_degrees,
    to_millis_precision,
    vault_number,
)
from diskpulse.functions.identifiers import (
    MODEL_PATTERN,
    SERIAL_NUMBER_PATTERN,
    valid_model,
    valid_serial_number,
)
from diskpulse.functions.windows import day_start_ms, window_start_ms

__all__ = [
    "MODEL_PATTERN",
    "SERIAL_NUMBER_PATTERN",
    "day_start_ms",
    "failure_flag",
    "is_decimal_number",
    "is_integer_text",
    "is_present",
    "parse_reading_time",
    "temperature_degrees",
    "to_millis_precision",
    "valid_model",
    "valid_serial_number",
    "vault_number",
    "window_start_ms",
]
