"""Business definitions shared by all jobs, as column expressions over the stored tables."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    sha2,
    unhex,
    unix_date,
    when,
)

from shelfspark.functions.text import null_to_empty, trim_whitespace

# Sentinel stored for reviews with no date.
UNKNOWN_DATE = datetime.date(1900, 1, 1)

# Key of a sales counter time series: one product option at one store.
SERIES_KEY = ["prd_id", "url", "option_name"]


def brand_key() -> Column:
    """Trim and lowercase `brand` so that variants of a brand share one key; null if blank."""
    return nullif(lower(trim_whitespace("brand")), lit(""))


def positive_or_null(column: str) -> Column:
    """Return the value if positive, else null. The crawler stores 0 for prices and counts it could not parse."""
    return when(col(column) > 0, col(column))


def rating(column: str = "review_rate") -> Column:
    """Return the value if it is a valid rating (1 to 5), else null."""
    return when(col(column).between(1, 5), col(column))


def has_known_date() -> Column:
    """Return whether the review date is known; never null."""
    return col("review_date").isNotNull() & (
        col("review_date") != unknown_date_literal()
    )


def unknown_date_literal() -> Column:
    """Return `UNKNOWN_DATE` as a date literal."""
    return lit(UNKNOWN_DATE.isoformat()).cast("date")


def review_date_or_default() -> Column:
    """Return the review date, or `UNKNOWN_DATE` if it is null."""
    return coalesce("review_date", unknown_date_literal())


def review_dedup_key() -> Column:
    """Return a review's deduplication key: a 32-byte digest of its product, user, date, title and text.

    Nulls are treated as '' or `UNKNOWN_DATE`. Joining and grouping on the digest avoids shuffling the text columns.
    """
    text_cols = [
        null_to_empty(name) for name in ("user_id", "review_title", "review_text")
    ]
    numeric_cols = [
        col("prd_id"),
        unix_date(review_date_or_default()),
        *map(octet_length, text_cols),
    ]
    return unhex(
        sha2(
            concat_ws(
                ":", *[column.cast("string") for column in numeric_cols], *text_cols
            ),
            256,
        )
    )
