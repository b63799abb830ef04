from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from routebasket.functions.codes import extract_code_from_key, customer_key, pad_code
from routebasket.functions.dates import (
    business_date,
    date_from_number,
    iso_date,
    iso_weekday,
)
from routebasket.functions.text import has_token, map_lookup, strip_text
from routebasket.functions.values import nulls_last, percent_change
from routebasket.session import session_options


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, dtype, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply_to_values


def test_pad_code_does_not_truncate(evaluate):
    assert evaluate(lambda code: pad_code(code, 2), "int", [7, 112, None]) == [
        "07",
        "112",
        None,
    ]


def test_customer_key_is_null_when_a_component_is_null(evaluate):
    keys = evaluate(
        lambda code: customer_key("MX", lit("0030"), code), "bigint", [2**40, None]
    )
    assert keys == [f"MX|0030|{2**40}", None]


def test_extract_code_accepts_only_ascii_digits(evaluate):
    keys = [
        "MX|007|PT",
        "MX|" + "9" * 18,
        "MX|" + "1" * 19,
        "MX|7\n",
        "MX|-7",
        "MX|٧",
        "7",
        None,
    ]
    assert (
        evaluate(lambda key: extract_code_from_key(key, 2), "string", keys)
        == [7, 10**18 - 1] + [None] * 6
    )


def test_strip_text_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    texts = [
        "\t A  B\xa0",
        "\N{EM SPACE}É\r\n",
        "\N{ZERO WIDTH SPACE}A",
        " \t",
        "",
        None,
    ]
    assert evaluate(strip_text, "string", texts) == [
        "A  B",
        "É",
        "\N{ZERO WIDTH SPACE}A",
        "",
        "",
        None,
    ]


def test_has_token_requires_exact_match(evaluate):
    actual = evaluate(
        lambda days: has_token(days, lit("5")),
        "string",
        ["2;5", "15", "2; 5", "5.0", None],
    )
    assert actual == [True, False, False, False, False]


def test_map_lookup_falls_back_to_default(evaluate):
    assert evaluate(
        lambda key: map_lookup(key, {"a": 1}, 9), "string", ["a", "A", None]
    ) == [1, 9, 9]
    assert evaluate(lambda key: map_lookup(key, {}, key), "string", ["a"]) == ["a"]


def test_date_from_number_parses_only_valid_yyyymmdd_dates(evaluate):
    def reference_parse_date(number):
        try:
            return (
                date(number // 10_000, number // 100 % 100, number % 100)
                if len(str(number)) == 8
                else None
            )
        except ValueError:
            return None

    numbers = [
        *range(2023_00_00, 2024_14_00),
        0,
        -2024_05_16,
        224_05_16,
        9999_12_31,
        2**31 - 1,
        -(2**31),
    ]
    assert evaluate(date_from_number, "int", numbers) == [
        reference_parse_date(number) for number in numbers
    ]


def test_iso_dates_are_parsed_strictly(evaluate):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29T10",
        "2024",
        "0000-01-01",
    ]
    assert evaluate(iso_date, "string", texts) == [date(2024, 2, 29)] + [None] * 6


def test_iso_weekday_starts_on_monday(evaluate):
    assert evaluate(iso_weekday, "date", [date(2024, 5, 19), date(2024, 5, 20)]) == [
        7,
        1,
    ]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"]
)
def test_business_date_ignores_session_time_zone(spark, evaluate, session_zone):
    timestamps = [
        datetime(2024, 5, 16, *time, tzinfo=timezone.utc)
        for time in [(4, 59, 59, 999_999), (5,)]
    ]
    with session_options(spark, {"spark.sql.session.timeZone": session_zone}):
        dates = evaluate(
            lambda ts: business_date(ts, "America/Lima"), "timestamp", timestamps
        )
    assert dates == [date(2024, 5, 15), date(2024, 5, 16)]


def test_percent_change_is_negative_for_zero_baseline(evaluate):
    pairs = [[120, 100], [100, 100], [100, 0], [0, 0], [50, -100]]
    assert evaluate(
        lambda pair: percent_change(pair[0], pair[1]), "array<int>", pairs
    ) == [20, 0, -1, -1, -150]


def test_nulls_last_preserves_order_of_non_null_values(evaluate):
    assert evaluate(nulls_last, "array<int>", [[None, 3, None, 1], []]) == [
        [3, 1, None, None],
        [],
    ]
