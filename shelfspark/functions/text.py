"""Column expressions for text. Unparseable input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    translate,
    when,
)

WHITESPACE = " \t\r\n"
UNKNOWN = "unknown"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return coalesce(trim_whitespace(text), lit("")) == ""


def or_unknown(text: Column | str) -> Column:
    """Replace blank text with 'unknown'."""
    return coalesce(when(is_blank(text), UNKNOWN), text)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def remove_substring(text: Column | str, substring: str) -> Column:
    """Remove every occurrence of `substring`."""
    return replace(text, lit(substring))


def remove_digits(text: Column | str) -> Column:
    """Remove the digits 0 to 9."""
    return translate(text, "0123456789", "")


def remove_quotes(text: Column | str) -> Column:
    """Remove ASCII single and double quotes."""
    return translate(text, "'\"", "")


def first_line(text: Column | str) -> Column:
    """Return the text before the first newline, trimmed."""
    return trim_whitespace(substring_index(text, "\n", 1))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match of `pattern`; null if nothing matches or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def amount(text: Column | str) -> Column:
    """Parse an unsigned integer of up to 18 digits, ignoring commas: ' 12,900' becomes 12900."""
    return regexp_extract_or_null(
        remove_substring(trim_whitespace(text), ","), r"\A([0-9]{1,18})\z"
    ).cast("bigint")


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal number as a double: '4.5' becomes 4.5. Values with a sign or exponent return null."""
    return regexp_extract_or_null(
        trim_whitespace(text), r"\A([0-9]+(?:\.[0-9]+)?)\z"
    ).cast("double")


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words (runs of Unicode letters), in order; an empty array for null text.

    Tokenization comes first because lowercasing a letter can introduce a combining mark.
    """
    return transform(
        regexp_extract_all(null_to_empty(text), lit(r"\p{L}+"), 0),
        lambda word: lower(word),
    )


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(words(text))


def sentences(text: Column | str) -> Column:
    """Split the text on '.', '!', '?' and newlines, dropping empty segments."""
    return regexp_extract_all(null_to_empty(text), lit(r"[^.!?\n]+"), 0)
