"""Boundary tests for report thresholds, using synthetic rows and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shiftlake.attendance import coverage, employees
from shiftlake.audits import punches as audits
from shiftlake.audits.adjustments import closed_month_adjustments
from shiftlake.audits.buddy_punching import buddy_punch_pairs
from shiftlake.models.attendance import daily_attendance
from shiftlake.schemas import DIM_EMPLOYEES, LOOKUP_REQUESTS, STG_TIMESHEETS
from shiftlake.service.summaries import get_requested_summaries
from shiftlake.workforce import headcount
from tests.building import table
from tests.comparing import assert_same_rows

ID = "client_employee_id"
MONDAY = datetime(2025, 3, 3)
TICK = timedelta(microseconds=1)


def day(offset: int) -> date:
    return timestamp_at(24 * offset).date()


def timestamp_at(hours: float) -> datetime:
    return MONDAY + timedelta(hours=hours)


def make_shift(
    employee_id: str, start: datetime, end: datetime, hours: str = "8", **overrides
) -> dict:
    time_fields = {
        "punch_apply_date": start.date(),
        "punch_in_datetime": start,
        "punch_out_datetime": end,
    }
    return {
        ID: employee_id,
        "department_id": "1",
        "hours_worked": Decimal(hours),
        **time_fields,
        **overrides,
    }


def make_daily_shifts(employee_id: str, day_offsets, **overrides) -> list[dict]:
    return [
        make_shift(
            employee_id,
            timestamp_at(24 * offset + 8),
            timestamp_at(24 * offset + 16),
            **overrides,
        )
        for offset in day_offsets
    ]


@pytest.fixture
def silver(spark):
    return lambda *rows: table(spark, STG_TIMESHEETS, rows)


@pytest.fixture
def staff(spark):
    return lambda *rows: table(spark, DIM_EMPLOYEES, rows)


def test_hours_mismatch_tolerates_up_to_45_minutes(silver):
    punches = silver(
        make_shift("long", timestamp_at(8), timestamp_at(16.75)),
        make_shift("too long", timestamp_at(8), timestamp_at(16.75) + TICK),
        make_shift("short", timestamp_at(8), timestamp_at(15.25)),
        make_shift("too short", timestamp_at(8), timestamp_at(15.25) - TICK),
    )
    assert_same_rows(
        audits.hours_mismatch(punches).select(ID), [["too long"], ["too short"]]
    )


def test_work_shifts_merge_gaps_up_to_1_hour_and_flag_rest_under_11_hours(silver):
    second_punch_ins = {
        "a": timestamp_at(11),
        "b": timestamp_at(11) + TICK,
        "c": timestamp_at(21) - TICK,
        "d": timestamp_at(21),
    }
    punches = [
        make_shift(employee_id, timestamp_at(8), timestamp_at(10))
        for employee_id in second_punch_ins
    ]
    punches += [
        make_shift(employee_id, start, timestamp_at(23))
        for employee_id, start in second_punch_ins.items()
    ]
    punches += [
        make_shift("a day", timestamp_at(-1), timestamp_at(23)),
        make_shift("over a day", timestamp_at(-1) - TICK, timestamp_at(23)),
    ]
    last_shifts = coverage.work_shifts(silver(*punches)).filter("hour(shift_end) = 23")
    assert_same_rows(
        last_shifts.select(ID, "punches", "is_short_rest"),
        [
            ("a", 2, False),
            ("b", 1, True),
            ("c", 1, True),
            ("d", 1, False),
            ("a day", 1, False),
        ],
    )


def test_buddy_pairs_require_punches_within_10_seconds_on_at_least_10_dates(silver):
    def make_pair_shifts(
        name: str, num_days: int, gap_in: timedelta, gap_out: timedelta
    ) -> list[dict]:
        base_shifts = make_daily_shifts(
            f"{name} 1", range(num_days), department_id=name
        )
        buddy_intervals = [
            (row["punch_in_datetime"] + gap_in, row["punch_out_datetime"] - gap_out)
            for row in base_shifts
        ]
        return base_shifts + [
            make_shift(f"{name} 2", *interval, department_id=name)
            for interval in buddy_intervals
        ]

    max_gap = timedelta(seconds=10)
    punches = silver(
        *make_pair_shifts("close", 10, max_gap, max_gap),
        *make_pair_shifts("seldom", 9, max_gap, max_gap),
        *make_pair_shifts("apart in", 10, max_gap + TICK, max_gap),
        *make_pair_shifts("apart out", 10, max_gap, max_gap + TICK),
    )
    assert_same_rows(
        buddy_punch_pairs(punches), [("close 1", "close 2", 10, day(0), day(9))]
    )


def test_work_streak_requires_7_consecutive_days(silver):
    fact = daily_attendance(
        silver(
            *make_daily_shifts("seven", range(-4, 3)),
            *make_daily_shifts("six twice", {*range(13)} - {6}),
        )
    )
    assert_same_rows(employees.work_streaks(fact), [("seven", day(-4), day(2), 7, 56)])


def test_rolling_windows_include_6_and_27_preceding_days(silver):
    fact = daily_attendance(silver(*make_daily_shifts("a", [-28, -27, -7, -6, 0])))
    latest = employees.rolling_hours(fact).orderBy("work_date").tail(1)[0]
    assert (latest.hours_7d, latest.hours_28d, latest.days_28d) == (16, 32, 4)


def test_week_ends_on_sunday(silver, staff):
    fact = daily_attendance(silver(*make_daily_shifts("a", [0, 6, 7])))
    weekly_hours = employees.weekly_hours_vs_schedule(
        fact, staff({ID: "a", "scheduled_weekly_hour": 10})
    )
    assert_same_rows(
        weekly_hours.select("week_start", "excess_hours"), [(day(0), 6), (day(7), -2)]
    )


def test_idle_status_requires_over_45_days_and_ignores_future_punches(silver, staff):
    last_punch_offsets = {"a": -45, "b": -46, "c": 0, "d": 1}
    punches = silver(
        *(
            row
            for employee_id, offset in last_punch_offsets.items()
            for row in make_daily_shifts(employee_id, [offset])
        )
    )
    active_df = staff(
        *({ID: employee_id, "is_active": True} for employee_id in last_punch_offsets)
    )
    idle_df = employees.idle_active_employees(punches, active_df, day(0))
    assert_same_rows(
        idle_df.select(ID, "status"), [("b", "idle"), ("d", "never_clocked")]
    )


def test_adjacent_punches_do_not_overlap_or_increase_peak_staffing(silver):
    adjacent = [
        make_shift("a", timestamp_at(8), timestamp_at(12)),
        make_shift("a", timestamp_at(12), timestamp_at(16)),
    ]
    overlapping = [
        make_shift("b", timestamp_at(20), timestamp_at(22)),
        make_shift("b", timestamp_at(22) - TICK, timestamp_at(23)),
    ]
    punches = silver(*adjacent, *overlapping)
    assert_same_rows(
        audits.overlapping_punches(punches).select(ID, "overlap_seconds"), [("b", 1e-6)]
    )
    assert coverage.peak_staffing(punches).first()[2:] == (2, timestamp_at(22) - TICK)


def test_overnight_shift_splits_into_hourly_buckets_across_week_boundary(silver):
    hourly_staffing = coverage.staffing_by_hour(
        silver(make_shift("a", timestamp_at(-0.5), timestamp_at(1)))
    )
    assert_same_rows(
        hourly_staffing.drop("department_name"), [(7, 23, 1, 0.5), (1, 0, 1, 1.0)]
    )


def test_hire_and_term_dates_allow_punches_but_headcount_excludes_term_date(
    silver, staff
):
    terminated_df = staff(
        {ID: "a", "hire_date": day(1), "recent_hire_date": day(1), "term_date": day(3)}
    )
    findings = audits.punches_outside_employment(
        silver(*make_daily_shifts("a", range(5))), terminated_df
    )
    assert_same_rows(
        findings.select("finding", "punches", "first_work_date"),
        [("before_hire", 1, day(0)), ("after_termination", 1, day(4))],
    )
    daily_headcount = headcount.active_headcount_daily(
        terminated_df, day(0), day(4)
    ).orderBy("calendar_date")
    assert [row.headcount for row in daily_headcount.collect()] == [0, 1, 1, 0, 0]


def test_monthly_turnover_includes_first_day_of_month(staff):
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    turnover = headcount.turnover_monthly(
        staff({ID: "a", "recent_hire_date": march, "term_date": april}), march, april
    )
    assert_same_rows(
        turnover.select("month_start", "opening", "hires", "leavers", "closing"),
        [(march, 0, 1, 0, 1), (april, 1, 0, 1, 0)],
    )


def test_summary_date_range_is_inclusive(spark, silver):
    punches = silver(
        *make_daily_shifts("a", [0, 2, 4], department_name="Lab"),
        *make_daily_shifts("a", [1], department_name="Ward"),
    )
    date_ranges = [
        (day(1), day(2)),
        (day(2), None),
        (None, day(0)),
        (day(3), day(3)),
        (day(2), day(1)),
    ]
    requests = [
        {"request_id": i, ID: "a", "start_date": start, "end_date": end}
        for i, (start, end) in enumerate(date_ranges)
    ]
    summaries = get_requested_summaries(
        punches, table(spark, LOOKUP_REQUESTS, requests)
    )
    assert_same_rows(
        summaries.select("request_id", "total_records", "unique_departments"),
        [(0, 2, 2), (1, 2, 1), (2, 1, 1), (3, None, None), (4, None, None)],
    )


def test_adjustments_include_only_changes_loaded_after_work_month(silver):
    april, may, june = (datetime(2025, month, 1) for month in (4, 5, 6))
    loads = [
        ("Lab", "8", april - TICK),
        ("Lab", "7", april),
        ("Lab", "7", may),
        ("Ward", "7", june),
    ]
    versions = silver(
        *(
            make_shift(
                "a",
                timestamp_at(8),
                timestamp_at(16),
                hours,
                department_name=department,
                loaded_at=loaded_at,
            )
            for department, hours, loaded_at in loads
        )
    )
    assert_same_rows(
        closed_month_adjustments(versions).select(
            "department_name", "load_month", "punches_after", "hours_change"
        ),
        [
            ("Lab", april.date(), 1, -1),
            ("Lab", june.date(), 0, -7),
            ("Ward", june.date(), 1, 7),
        ],
    )
