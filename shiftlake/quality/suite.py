"""Run data quality rules and report their statuses or violations."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.operators.merge import union_all
from shiftlake.quality.checks import RowRule, Rule, Tables, ValueRule
from shiftlake.runtime import local_table
from shiftlake.schemas import BIGINT, INT, schema_of

PASS, WARN, ERROR = "pass", "warn", "error"


def run_suite(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its number of ``failures`` and its ``status``."""

    def count_failures(df: DataFrame, aggregates: dict[Rule, str]) -> DataFrame:
        entries = ", ".join(
            f"{rules.index(rule)}, {sql}" for rule, sql in aggregates.items()
        )
        return df.selectExpr(f"map({entries}) AS counts")

    counts = [
        count_failures(
            tables[table], {rule: f"count_if({rule.violation})" for rule in table_rules}
        )
        for table, table_rules in _row_rules_by_table(rules).items()
    ]
    counts += [
        count_failures(
            rule.failing(tables),
            {rule: "sum(row_count)" if rule.counts_rows else "count(*)"},
        )
        for rule in rules
        if isinstance(rule, ValueRule)
    ]
    failures = F.zeroifnull("failures")
    status = (
        F.when(failures > F.col("error_above"), ERROR)
        .when(failures > F.col("warn_above"), WARN)
        .otherwise(PASS)
    )
    rule_counts = union_all(counts).select(
        F.explode("counts").alias("rule", "failures")
    )
    return rule_counts.join(
        _rule_metadata(rule_counts.sparkSession, rules), "rule"
    ).select(
        "table_name",
        "check_name",
        "subject",
        failures.alias("failures"),
        status.alias("status"),
    )


def worst_status(report: DataFrame) -> str:
    """Return the most severe status in a suite report."""
    statuses = report.agg(F.collect_set("status")).first()[0]
    return max(statuses, key=(PASS, WARN, ERROR).index, default=PASS)


def failing_rows(
    tables: Tables,
    rules: Sequence[RowRule],
    get_id_columns: Callable[[str], Sequence[Column | str]],
    value_type: str | None = None,
) -> DataFrame:
    """Return one row per rule and failing row, scanning each table once.

    ``get_id_columns`` returns the columns that identify a row of the given table. If
    ``value_type`` is set, the rule's column is cast to that type and included as ``bad_value``.
    """

    def build_violation(rule: RowRule) -> Column:
        value_fields = (
            [F.col(rule.subject).cast(value_type).alias("bad_value")]
            if value_type
            else []
        )
        subject = F.lit(rule.subject).alias("subject")
        return F.when(F.expr(rule.violation), F.struct(subject, *value_fields))

    def find_violations(table: str, table_rules: list[RowRule]) -> DataFrame:
        has_violation = " OR ".join(rule.violation for rule in table_rules)
        violations = F.inline(
            F.array_compact(F.array(*map(build_violation, table_rules)))
        )
        invalid_rows = tables[table].filter(has_violation)
        return invalid_rows.select(
            F.lit(table).alias("table_name"), violations, *get_id_columns(table)
        )

    return union_all(
        find_violations(table, table_rules)
        for table, table_rules in _row_rules_by_table(rules).items()
    )


def failing_values(
    tables: Tables, rules: Sequence[ValueRule], value_column: str
) -> DataFrame:
    """Return one row per single-column rule and failing value, stored in ``value_column``."""
    return union_all(
        rule.failing(tables).select(
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.subject).alias("subject"),
            F.col("value").cast("string").alias(value_column),
            "row_count",
        )
        for rule in rules
    )


def _row_rules_by_table(rules: Sequence[Rule]) -> dict[str, list[RowRule]]:
    by_table = defaultdict(list)
    for rule in rules:
        if isinstance(rule, RowRule):
            by_table[rule.table].append(rule)
    return by_table


def _rule_metadata(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    schema = schema_of(
        ("rule", "table_name", "check_name", "subject", "warn_above", "error_above"),
        rule=INT,
        warn_above=BIGINT,
        error_above=BIGINT,
    )
    rows = [
        (index, rule.table, rule.check, rule.subject, *astuple(rule.severity))
        for index, rule in enumerate(rules)
    ]
    return local_table(spark, rows, schema)
