"""Unit tests for column expressions."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import table
from wattledger.functions import csv_text, dates, identifiers, measures, text


def assert_function_results(
    spark, column_fn, expected: dict, data_type: str = "string"
) -> None:
    input_df = table(spark, f"value {data_type}", ((value,) for value in expected))
    actual = input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(expected, actual, strict=True)) == expected


def test_accepts_only_complete_valid_iso_dates(spark):
    valid = {
        "2026-01-28": datetime(2026, 1, 28),
        "0001-01-01": datetime(1, 1, 1),
        "9999-12-31T23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2026-02-30",
        "0000-01-01",
        "2026",
        "2026-01",
        " 2026-01-28",
        "2026-01-28\n",
        "junk",
    ]
    invalid += [
        "2026-01-28 24:00:00",
        "2026-01-28 10:00",
        "2026-01-28T10:00:00Z",
        "",
        None,
    ]
    assert_function_results(
        spark, dates.valid_timestamp, valid | dict.fromkeys(invalid)
    )
    assert_function_results(
        spark,
        dates.valid_day,
        {k: v.date() for k, v in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_timestamp_tries_fallback_formats_in_order_and_ignores_dst(spark):
    formats = ["dd/MM/yyyy HH:mm", "dd/MM/yyyy", "MM/dd/yyyy"]
    expected = {
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "01/02/2026": datetime(2026, 2, 1),
        "01/13/2026": datetime(2026, 1, 13),
        "2026-01-05": datetime(2026, 1, 5),
        "31/02/2026": None,
        None: None,
    }
    assert_function_results(
        spark, lambda value: dates.parse_timestamp(value, formats), expected
    )


def test_in_month_matches_full_calendar_month_and_never_returns_null(spark):
    as_of = date(2025, 12, 15)
    expected = {
        datetime(2025, 12, 1): True,
        datetime(2025, 12, 31, 23, 59, 59): True,
        datetime(2025, 11, 30, 23, 59, 59): False,
        datetime(2026, 1, 1): False,
        datetime(2024, 12, 15): False,
        None: False,
    }
    assert_function_results(
        spark, lambda value: dates.in_month(value, as_of), expected, "timestamp_ntz"
    )
    string_cases = {ts and str(ts): is_in_month for ts, is_in_month in expected.items()}
    assert_function_results(
        spark,
        lambda value: dates.text_in_month(value, as_of),
        string_cases | {"2025-12-32": False},
    )


def test_latest_date_as_of(spark):
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    expected = {date(2024, 12, 31): None, january: january, date(2025, 2, 28): january}
    expected |= {date(2062, 1, 1): march, None: None}
    assert_function_results(
        spark,
        lambda day: dates.latest_date_as_of(day, [march, january]),
        expected,
        "date",
    )


def test_last_segment(spark):
    expected = {"a/b": "b", "a": "a", "a/b/": "", "a/b?x=1": "b?x=1", None: None}
    assert_function_results(spark, text.last_segment, expected)


def test_file_stem(spark):
    expected = {
        "d/a.v2.csv": "a.v2",
        "d.x/plain": "plain",
        ".a.csv": ".a",
        "..a": "..a",
        "a.": "a",
    }
    assert_function_results(
        spark, text.file_stem, expected | {".csv": ".csv", "...": "..."}
    )


def test_case_folding_applies_only_to_ascii(spark):
    assert_function_results(spark, text.ascii_lower, {"ÉtÉ-AB\u212a": "ÉtÉ-ab\u212a"})
    assert_function_results(
        spark, text.squeeze, {"Chat-1.5B é\u212a": "chat15b", "": ""}
    )


def test_shingles(spark):
    expected = {"ababa": ["aba", "bab"], "abc": ["abc"], "ab": [], None: None}
    assert_function_results(spark, lambda value: text.shingles(value, 3), expected)


def test_identifiers_split_on_single_slash(spark):
    expected = {"a/b": ("a", "b"), "a": ("a", None), "a/": ("a", ""), "/b": ("", "b")}
    expected |= {"a/b/c": (None, None), None: (None, None)}
    assert_function_results(
        spark,
        identifiers.company_of,
        {model: parts[0] for model, parts in expected.items()},
    )
    assert_function_results(
        spark,
        identifiers.model_name_of,
        {model: parts[1] for model, parts in expected.items()},
    )


def test_negative_and_non_finite_values_become_null(spark):
    expected = {
        0.0: 0.0,
        2.5: 2.5,
        -1.0: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert_function_results(spark, measures.non_negative, expected, "double")


def test_try_cast_text_requires_valid_format_for_target_type(spark):
    cases = {
        "bigint": {
            "+7": 7,
            "-007": -7,
            "1.0": None,
            " 1": None,
            str(2**63): None,
            "١": None,
        },
        "double": {
            "1": 1.0,
            ".5": 0.5,
            "2.": 2.0,
            "2.5e-1": 0.25,
            "3d": None,
            "inf": None,
        },
        "boolean": {"TRUE": True, "false": False, "yes": None, "1": None, "tRue": None},
        "date": {"2026-01-05": date(2026, 1, 5), "2026": None},
    }
    for dtype, expected in cases.items():
        assert_function_results(
            spark,
            lambda value, dtype=dtype: csv_text.try_cast_text(value, dtype),
            expected,
        )


def test_parses_header_and_suffixes_duplicate_names(spark):
    expected = {
        '\ufeff"a,b",c,\r': ["a,b", "c", ""],
        "n,N,n,n": ["n", "N", "n.1", "n.2"],
    }
    assert_function_results(
        spark,
        lambda line: csv_text.suffix_duplicate_names(csv_text.parse_header(line)),
        expected,
    )
