"""Column-level functions: text parsing, dates and amounts."""

from orderflow.functions.csvline import (
    csv_fields, field_value, is_well_formed, record_parts, record_values, with_record_fields,
)
from orderflow.functions.parsing import (
    line_amount,
    parse_day_first_date,
    parse_invoice_time,
    parse_month_label,
    parse_number,
    parse_timestamp,
    strip_separators,
    target_variance,
    try_parse_number,
    year_month,
)

__all__ = [
    "csv_fields", "field_value", "is_well_formed", "record_parts", "record_values", "with_record_fields",
    "line_amount", "parse_day_first_date", "parse_invoice_time", "parse_month_label", "parse_number", "parse_timestamp", "strip_separators",
    "target_variance", "try_parse_number", "year_month",
]
