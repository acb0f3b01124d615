"""Column expressions shared by the jobs, and their SQL-callable forms."""

from reelstat.functions.expressions import (
    five_year_period,
    is_valid_rating,
    percentage,
    profit_pct,
    release_year,
    utc_date,
    utc_month,
    utc_year,
    word_count,
)
from reelstat.functions.sql_functions import register_sql_functions

__all__ = [
    "five_year_period",
    "is_valid_rating",
    "percentage",
    "profit_pct",
    "register_sql_functions",
    "release_year",
    "utc_date",
    "utc_month",
    "utc_year",
    "word_count",
]
