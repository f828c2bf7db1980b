from datetime import date, datetime

from pyspark.sql.functions import col, concat_ws, split

from shelfspark.functions import dates, json_values, text
from shelfspark.functions.shop import review_dedup_key
from tests.support.samples import review
from tests.support.tables import make_df


def assert_maps(column_fn, cases: dict, value_type: str = "string"):
    df = make_df(f"value {value_type}", [(value,) for value in cases]).select(
        "value", column_fn(col("value"))
    )
    assert dict(df.collect()) == cases


def test_amount_parses_only_ascii_digits_and_commas():
    invalid = dict.fromkeys(
        [None, "", ",", "-1", "1.0", "1 000", "12원", "１２", "9" * 19, "\xa01"]
    )
    assert_maps(
        text.amount, {" 12,900\n": 12900, "007": 7, "9" * 18: 10**18 - 1, **invalid}
    )


def test_decimal_number_rejects_sign_and_exponent():
    assert_maps(
        text.decimal_number,
        {
            " 4.5": 4.5,
            "5": 5.0,
            **dict.fromkeys([None, "4.", ".5", "-1", "1e1", "NaN"]),
        },
    )


def test_words_are_tokenized_before_lowercasing():
    cases = {
        "Good, GOOD!좋아요 a1b": ["good", "good", "좋아요", "a", "b"],
        "İx": ["i̇x"],
        None: [],
        "1.": [],
    }
    assert_maps(text.words, cases)


def test_sentences_split_only_on_terminal_punctuation_and_line_feeds():
    assert_maps(text.sentences, {"a. b!?c\nd,\re": ["a", " b", "c", "d,\re"], None: []})


def test_or_unknown_fills_blanks_without_trimming_other_values():
    assert_maps(
        text.or_unknown,
        {None: "unknown", " \t\r\n": "unknown", " a ": " a ", "\xa0": "\xa0"},
    )


def test_iso_week_labels_across_year_boundary():
    def format_labels(day):
        return concat_ws(
            " ",
            dates.year_label(day),
            dates.year_label(day, iso=True),
            dates.week_label(day),
        )

    assert_maps(
        format_labels,
        {date(2024, 12, 30): "Y2024 Y2025 W01", date(2021, 1, 3): "Y2021 Y2020 W53"},
        "date",
    )


def test_invalid_dates_are_null():
    def parse_date(value):
        return dates.date_or_null(
            *[split(value, "-")[index].cast("int") for index in range(3)]
        )

    assert_maps(
        parse_date,
        {
            "2024-2-29": date(2024, 2, 29),
            **dict.fromkeys(["2023-2-29", "2024-0-1", "2024-1-0"]),
        },
    )


def test_from_epoch_millis_ignores_time_zone_and_returns_null_on_overflow():
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
        1741487400000: datetime(2025, 3, 9, 2, 30),
        2**62: None,
    }
    assert_maps(dates.from_epoch_millis, cases, "bigint")


def test_parse_json_document_rejects_malformed_json_and_trailing_content():
    invalid = dict.fromkeys(
        [None, "", "{} {}", "{}]", '{},"x"', "{", "{'a': 1}", "[1,]", "NaN"], False
    )
    valid = dict.fromkeys([" {}\n", "null", "1", '{"a": 1, "a": 2}'], True)
    assert_maps(
        lambda value: json_values.parse_json_document(value).isNotNull(),
        valid | invalid,
    )


def test_json_integer_rejects_fractions_exponents_and_strings():
    cases = {
        "-5": -5,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(["5.0", "5e0", '"5"', str(2**63), "true", "[5]"]),
    }
    assert_maps(
        lambda value: json_values.json_integer(json_values.parse_json_document(value)),
        cases,
    )


def test_review_dedup_key_treats_nulls_as_defaults_and_preserves_field_boundaries():
    rows = [
        review(1, None, user_id=None, review_date=None),
        review(
            2,
            "",
            user_id="",
            review_title="",
            review_date=date(1900, 1, 1),
            review_rate=3.0,
        ),
        review(3, "c", user_id="", review_title="a:b"),
        review(4, "b:c", user_id="", review_title="a"),
    ]
    first, second, third, fourth = (
        row[0] for row in make_df("reviews", rows).select(review_dedup_key()).collect()
    )
    assert first == second
    assert third != fourth
