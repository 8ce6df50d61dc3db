"""Column expressions: ``Column -> Column`` building blocks for the jobs."""

from quarry.functions.dates import (
    age_in_years,
    as_of_date,
    first_listed_year,
    floor_to_day,
    latest_date_in_list,
    latest_timestamp_in_list,
    listed_years,
    parse_date_midnight,
    parse_date_text,
    parse_floor_day,
    parse_timestamp,
    year_range,
    years_since,
)
from quarry.functions.numbers import product_long, threshold_label
from quarry.functions.text import earner_line, joined_address, non_empty, split_get

__all__ = [
    "age_in_years",
    "as_of_date",
    "earner_line",
    "first_listed_year",
    "floor_to_day",
    "joined_address",
    "latest_date_in_list",
    "latest_timestamp_in_list",
    "listed_years",
    "non_empty",
    "parse_date_midnight",
    "parse_date_text",
    "parse_floor_day",
    "parse_timestamp",
    "product_long",
    "split_get",
    "threshold_label",
    "year_range",
    "years_since",
]
