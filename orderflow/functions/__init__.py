"""Column expressions shared by the jobs (all built-in Spark functions, no UDFs)."""

from orderflow.functions.columns import (
    cast_money, composite_key, day_of, double_text, epoch_seconds, exact_sum,
    fill_missing_dates, format_csv_line, month_of, nullif_empty, split_fields,
    split_key, stamp_partition_date, strip_quotes, truncate_date, ts_from_text,
    year_of,
)

__all__ = [
    "cast_money", "composite_key", "day_of", "double_text", "epoch_seconds", "exact_sum",
    "fill_missing_dates", "format_csv_line", "month_of", "nullif_empty", "split_fields",
    "split_key", "stamp_partition_date", "strip_quotes", "truncate_date", "ts_from_text",
    "year_of",
]
