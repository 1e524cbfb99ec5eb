"""Test that each rule type detects invalid data and that severity thresholds set the status."""

from collections import Counter

from shiftlake.quality import checks
from shiftlake.quality.rules import WAREHOUSE_RULES
from shiftlake.quality.suite import run_suite, worst_status
from tests.building import table
from tests.comparing import assert_same_rows


def test_warehouse_rule_counts_by_check_type():
    assert Counter(rule.check for rule in WAREHOUSE_RULES) == {
        "not_null": 22,
        "unique": 3,
        "unique_combination": 1,
        "accepted_values": 3,
        "accepted_range": 1,
        "column_expression": 8,
        "row_expression": 6,
        "relationship": 2,
    }


def test_each_rule_type_counts_failures(spark):
    rows = [
        ("a", 0),
        ("", 24),
        ("", 25),
        ("x", -1),
        ("x", None),
        ("x", 3),
        (None, 3),
        (None, 3),
    ]
    tables = {
        "rows": table(spark, "code string, hours int", rows),
        "codes": table(spark, "key string", [("a",), ("a",), (None,)]),
    }
    rules = [
        checks.not_null("rows", "code"),
        checks.unique("rows", "code"),
        checks.unique_combination("rows", "both", ["code", "hours"]),
        checks.accepted_values("rows", "code", ["a", ""]),
        checks.accepted_range("rows", "hours", 0, 24),
        checks.column_expression("rows", "hours", "> 3"),
        checks.row_expression("rows", "fits", "length(code) <= hours"),
        checks.relationship("rows", "code", "codes", "key"),
    ]
    expected_failures = [2, 2, 1, 1, 2, 5, 2, 5]
    report = run_suite(tables, rules).select("check_name", "failures")
    assert_same_rows(report, zip((rule.check for rule in rules), expected_failures))
    assert_same_rows(rules[4].failing(tables), [("", 25), ("x", -1)])
    assert_same_rows(rules[7].failing(tables), [("", 2), ("x", 3)])


def test_severity_thresholds_determine_status(spark):
    severity = checks.Severity(error_above=10)
    rules = [
        checks.row_expression("rows", str(n), f"id >= {n}", severity)
        for n in (0, 10, 11)
    ]
    rules += [checks.row_expression("rows", "only warns", "id < 0", checks.WARN_ONLY)]
    report = run_suite({"rows": spark.range(20)}, rules)
    assert_same_rows(
        report.select("failures", "status"),
        [(0, "pass"), (10, "warn"), (11, "error"), (20, "warn")],
    )
    assert worst_status(report) == "error"
    assert worst_status(report.filter("failures != 11")) == "warn"
