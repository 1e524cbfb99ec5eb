"""Edge-case tests for column expressions. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shiftlake.functions import clock, dates, parsing, text
from tests.building import settings, table


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    """Yield a function that maps each input string to the result of a column expression."""

    def run(expression, inputs):
        df = table(spark, "text string", [(value,) for value in inputs])
        return dict(df.select("text", expression(F.col("text"))).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield run


def test_parse_hours(evaluate):
    expected = {
        "8": Decimal(8),
        "8.085": Decimal("8.09"),
        "0999.994": Decimal("999.99"),
    }
    expected |= dict.fromkeys(["999.995", "9" * 50, "-8", ".5", "8.", "1e1"])
    expected |= dict.fromkeys([" 8", "8\n", "\N{ARABIC-INDIC DIGIT EIGHT}", "", None])
    assert evaluate(parsing.parse_hours, expected) == expected


def test_parse_date(evaluate):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2025-02-29", "2025", "2025-1-01", "2025-01-01 x", "0000-01-01", ""]
    )
    assert evaluate(parsing.parse_date, expected) == expected


def test_parse_timestamp(evaluate):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    variants = [
        "2025-03-09 02:30:00",
        "2025-03-09t02:30:00Z",
        "2025-03-09 02:30:00.0+99",
    ]
    expected = dict.fromkeys(variants, dst_gap_timestamp)
    expected["2025-03-09 02:30:00.1234569-05:00"] = datetime(
        2025, 3, 9, 2, 30, 0, 123456
    )
    suffixes = [
        "T02:30:00",
        " 24:00:00",
        " 23:59:60",
        " 02:30",
        " 02:30:00.",
        " 02:30:00 UTC",
        "",
    ]
    expected |= dict.fromkeys("2025-03-09" + suffix for suffix in suffixes)
    assert evaluate(parsing.parse_timestamp, expected) == expected


def test_parse_timestamp_rejects_single_invalid_character(evaluate):
    valid = "2025-03-09 02:30:00"
    malformed = {
        valid[:i] + char + valid[i + 1 :] for i in range(19) for char in " \tTZ+-.:x"
    }
    expected = dict.fromkeys(malformed - {valid})
    assert evaluate(parsing.parse_timestamp, expected) == expected


def test_timestamp_separators_are_configurable(evaluate):
    expected = {
        "2025-03-03T08:00:00": datetime(2025, 3, 3, 8),
        "2025-03-03 08:00:00": None,
    }
    assert evaluate(lambda col: parsing.parse_timestamp(col, "T"), expected) == expected


def test_parse_numeric_employee_fields(evaluate):
    experience = {
        " 3.25 ": Decimal("3.3"),
        "-0.25": Decimal("-0.3"),
        "999.95": None,
        "10+": None,
    }
    assert evaluate(parsing.parse_experience, experience) == experience
    hours = {
        " +40 ": 40,
        "-2147483648": -(2**31),
        "2147483648": None,
        "37.5": None,
        "\t4": None,
    }
    assert evaluate(parsing.parse_integer, hours) == hours


def test_parse_flag(evaluate):
    expected = dict.fromkeys(["1", " on", "Tr", "Y"], True)
    expected |= dict.fromkeys(["OF", "n ", "fal"], False)
    expected |= dict.fromkeys(["o", "truer", "2", " ", ""])
    assert evaluate(parsing.parse_flag, expected) == expected


def test_split_pipe_list(evaluate):
    expected = {
        "REG | OT": ["REG", "OT"],
        "a||b|": ["a", "", "b", ""],
        " a\t|\na ": [" a", "a "],
        " a ": [" a "],
        "": [],
        None: None,
    }
    assert evaluate(text.split_pipe_list, expected) == expected


def test_department_prefix_match_is_literal_and_case_insensitive(spark):
    cases = [
        ("8-1", "8-1 - Intake ", "Intake"),
        ("é+\\E", "É+\\e-Ward", "Ward"),
        ("1", "1-1-Lab", "1-Lab"),
        ("1.0", "100-Lab", "100-Lab"),
        ("1", " 1-Lab", "1-Lab"),
        ("", "- Lab", "Lab"),
        (None, "Lab", None),
    ]
    df = table(spark, "id string, name string, expected string", cases)
    stripped = text.strip_department_prefix(F.col("name"), F.col("id"))
    assert [tuple(row) for row in df.select("id", "name", stripped).collect()] == cases


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ("CAFÉ", {"Café 50%"}),
        ("f_ %0", {"Café 50%"}),
        ("50\\%", {"Café 50%"}),
        ("\\50", {"Café 50%", "500\nb"}),
        ("0_b", {"500\nb"}),
        ("a\\\\b", {"a\\b"}),
    ],
)
def test_search_wildcards(evaluate, search, found):
    inputs = ["Café 50%", "500\nb", "a\\b"]
    results = evaluate(lambda col: text.matches_search(col, search), inputs)
    assert {value for value, matches in results.items() if matches} == found


def test_wall_clock_arithmetic_ignores_dst(spark):
    start = datetime(2025, 3, 8, 22)
    end = datetime(2025, 3, 9, 2, 30, 0, 1)
    row = (
        spark.range(1)
        .select(
            clock.micros_between(
                clock.wall_clock_literal(start), clock.wall_clock_literal(end)
            ),
            clock.start_of_hour(clock.wall_clock_literal(end)),
            clock.micros_between(
                clock.wall_clock_literal(datetime.max),
                clock.wall_clock_literal(datetime.min),
            ),
        )
        .first()
    )
    full_range_micros = clock.to_micros(datetime.min - datetime.max)
    assert tuple(row) == (
        clock.to_micros(end - start),
        datetime(2025, 3, 9, 2),
        full_range_micros,
    )


def test_date_key_round_trip(evaluate):
    keys = {"0001-01-01": 10101, "2025-12-31": 20251231, "9999-12-31": 99991231}
    assert evaluate(lambda col: dates.date_key(col.cast("date")), keys) == keys
    decoded = evaluate(
        lambda col: dates.date_from_key(col.cast("int")), map(str, keys.values())
    )
    assert [day.isoformat() for day in decoded.values()] == list(keys)
