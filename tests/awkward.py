"""Small synthetic raw tables with deliberately dirty data, generated from a fixed seed.

Values are sampled from short lists so that ties, duplicates, boundary values and nulls are common.
The data is skewed toward one employee ID, one department and one birth date, and the work dates
span a year boundary and a daylight saving time transition.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from shiftlake.schemas import EDITABLE_FIELDS, LINEAGE
from shiftlake.sources.layers import RAW_SCHEMAS
from tests.building import employee, punch, write_table

SKEWED_ID = "007"
IDS = [f"{number:03}" for number in range(40)] + ["", "é1"]
LOAD_TIMESTAMPS = [
    datetime(2024, 12, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 12),
    datetime(2026, 1, 1),
]
DAYS = [
    date(2024, 12, 29) + timedelta(days=n)
    for n in (*range(6), *range(58, 74), 400, 401, 740)
]
DEPARTMENTS = [("100", "100-Lab")] * 4 + [
    ("8-1", "8-1 - Café"),
    ("a+b", "A+B-Ward_50%"),
    ("", ""),
]
BIRTH_DATES = ["1990-05-05", "1990-05-05", "1985-01-31"]
BAD_EMAILS = ["a@b", "a@b..c", "a b@c.d", "a@b.c\n"]
SEARCH_TERMS = ["", "l_e", "50\\%", "\\nurse", "a\\\\b", "50\\", "  ", "😀_"]
HIRE_DATES = [
    "2020-02-29",
    "2024-12-31",
    "2025-01-01",
    "2025-03-05",
    "2025-08-06",
    "2026-02-12",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    rows_by_table = {
        "bronze_employees": _inject_nulls_and_duplicates(
            rng, [_random_employee(rng) for _ in range(130)]
        ),
        "bronze_timesheets": _inject_nulls_and_duplicates(
            rng, [_random_punch(rng) for _ in range(2500)]
        ),
        "processed_files": _build_processed_files(),
        "employee_changes": [
            _random_change_request(rng, request_id) for request_id in range(400)
        ],
        "lookup_requests": [
            _random_api_request(rng, request_id, ["employee", "timesheets", "summary"])
            for request_id in range(300)
        ],
        "list_requests": [
            _random_api_request(rng, request_id, ["employees", "timesheets"])
            for request_id in range(70)
        ],
    }
    for name, schema in RAW_SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", schema, rows_by_table[name])


def _inject_nulls_and_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Add random nulls, exact duplicates and near-duplicates to ``rows`` in place and return it."""
    for row in rows:
        for column in row:
            if column not in LINEAGE and rng.random() < 0.02:
                row[column] = None
    for row in rows[: len(rows) // 5]:
        column = rng.choice(list(row))
        rows += [row, row | {column: rng.choice(rows)[column]}]
    return rows


def _pick_usual_or_edge_case(rng: Random, usual, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else usual


def _random_employee_id(rng: Random):
    known_id = rng.choice([SKEWED_ID, rng.choice(IDS[:4]), rng.choice(IDS)])
    return _pick_usual_or_edge_case(rng, known_id, None, "7")


def _random_employee(rng: Random) -> dict:
    pick = rng.choice
    department_id, department_name = pick(DEPARTMENTS)
    return employee(
        pick([SKEWED_ID, *IDS]),
        first_name=pick(["Ann", "Anna", "ÄNNE", "Jo", " ", "😀n"]),
        middle_name=pick(["", "J"]),
        last_name=pick(["Lee", "Leé", "Li", ""]),
        job_title=pick(["Nurse", "Porter", "50% cover", "a\\b"]),
        organization_name=pick(["North", "South", ""]),
        department_id=department_id,
        department_name=department_name,
        dob=_pick_usual_or_edge_case(rng, pick(BIRTH_DATES), "1900-01-01", "", "1980"),
        hire_date=_pick_usual_or_edge_case(rng, pick(HIRE_DATES), "2025-02-30"),
        recent_hire_date=pick(HIRE_DATES),
        term_date=pick(
            ["", "", "", "2025-03-05", "2025-06-29", "2025-06-30", "2026-02-03"]
        ),
        years_of_experience=_pick_usual_or_edge_case(
            rng, pick(["", "3.25", " -1 "]), "999.95", "10+"
        ),
        work_email=pick([f"{rng.randrange(45)}@example.test", " 1@EXAMPLE.test", ""]),
        cell_phone=pick([f"555-01{rng.randrange(15):02}", "000-000-0000", "12345"]),
        manager_employee_id=pick([*IDS, "", "", "", "nobody"]),
        fte_status=pick(["full_time", "on_call", "Full_time "]),
        is_per_deim=_pick_usual_or_edge_case(rng, pick(["", "Y", "of"]), "o"),
        scheduled_weekly_hour=_pick_usual_or_edge_case(
            rng, pick(["", "40", "+169", "2147483647"]), "37.5"
        ),
        active_status=pick(["1", "1", " TRUE", "0", ""]),
        loaded_at=pick(LOAD_TIMESTAMPS),
        source_file=pick(["employee_a.csv", "employee_B.csv"]),
    )


def _random_punch(rng: Random) -> dict:
    pick = rng.choice

    def format_with_noise(timestamp: datetime) -> str:
        text = timestamp.isoformat(" ")
        day_end = text[:11] + "24:00:00"
        edge_cases = (
            text.replace(" ", "t"),
            timestamp.isoformat(),
            text + "-05:00",
            day_end,
            "",
        )
        return _pick_usual_or_edge_case(rng, text, *edge_cases)

    day = pick(DAYS)
    scheduled_start = datetime.combine(day, datetime.min.time()) + timedelta(
        hours=pick([2, 8, 8, 13, 22])
    )
    punch_in = scheduled_start + timedelta(
        seconds=pick([0, 0, -10, 10.000001, 300, 300.5, 3600])
    )
    punch_out = punch_in + timedelta(
        hours=_pick_usual_or_edge_case(rng, pick([4, 8, 8]), -1, 0, 24, 30)
    )
    department_id, department_name = pick(DEPARTMENTS)
    home_id, home_name = pick(DEPARTMENTS)
    return punch(
        _random_employee_id(rng),
        department_id=department_id,
        department_name=department_name,
        home_department_id=home_id,
        home_department_name=home_name,
        pay_code=pick(["REG", "REG | OT", "reg|REG|", " ot ", "", "|", "[NULL]"]),
        punch_in_comment=pick(["[NULL]", "", "Bus|bus ", "CAFÉ\t| line\nbreak"]),
        punch_out_comment=pick(["[NULL]", "", "sent home", "[NULL]|x"]),
        hours_worked=_pick_usual_or_edge_case(
            rng, pick(["8", "7.25", "8.755", "4"]), "", "-8", ".5", "24.005", "1150"
        ),
        punch_apply_date=_pick_usual_or_edge_case(
            rng, day.isoformat(), "", "2025-02-30", "2025-03-01"
        ),
        punch_in_datetime=format_with_noise(punch_in),
        punch_out_datetime=format_with_noise(punch_out),
        scheduled_start_datetime=format_with_noise(scheduled_start),
        scheduled_end_datetime=format_with_noise(
            scheduled_start + timedelta(hours=8, minutes=pick([-5, 0, 5]))
        ),
        loaded_at=pick(LOAD_TIMESTAMPS),
        source_file=pick(["timesheet_a.csv", "timesheet_B.csv", "timesheet_é.csv"]),
    )


def _build_processed_files() -> list[dict]:
    entries = [
        ("timesheet_a.csv", "bronze.timesheets", 3),
        ("timesheet_B.csv", "bronze.employees", None),
        ("timesheet_empty.csv", "bronze.timesheets", 0),
        ("employee_a.csv", "bronze.employees", None),
    ]
    return [
        dict(zip(("file_name", "table_name", "record_count"), entry))
        for entry in entries
    ]


def _random_change_request(rng: Random, request_id: int) -> dict:
    pick = rng.choice
    dates = [None, *map(date.fromisoformat, HIRE_DATES)]
    field_names = [
        *EDITABLE_FIELDS,
        *["term_date", "recent_hire_date", "hire_date"] * 3,
        "tenure",
        None,
    ]
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 2, rng.randint(2, 28), 9),
        "change_kind": _pick_usual_or_edge_case(
            rng, pick(["create", *["patch"] * 3, "delete"]), "Patch"
        ),
        "client_employee_id": _pick_usual_or_edge_case(
            rng, pick([_random_employee_id(rng), f"n{request_id % 15}"]), "x" * 51
        ),
        "set_fields": _pick_usual_or_edge_case(
            rng, rng.sample(field_names, 3), None, []
        ),
        "fullname": _pick_usual_or_edge_case(
            rng, f"Name {request_id}", None, "", "😀" * 200, "x" * 201
        ),
        "work_email": _pick_usual_or_edge_case(
            rng, pick([None, "a@b.test"]), *BAD_EMAILS
        ),
        "years_of_experience": _pick_usual_or_edge_case(
            rng, pick([None, Decimal(99)]), Decimal("99.1")
        ),
        "scheduled_weekly_hour": _pick_usual_or_edge_case(
            rng, pick([None, 0, 168]), -1, 169
        ),
        "job_title": pick([None, f"Job {request_id}"]),
        "is_active": pick([None, True, False]),
        "term_date": pick([None, pick(dates)]),
        "dob": pick(dates),
        "hire_date": pick(dates),
        "recent_hire_date": pick(dates),
        "anniversary_date": pick(dates),
    }


def _random_api_request(rng: Random, request_id: int, endpoints: list[str]) -> dict:
    pick = rng.choice
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 2, 2),
        "endpoint": pick(endpoints),
        "client_employee_id": pick(
            [_random_employee_id(rng), _random_employee_id(rng), None]
        ),
        "start_date": pick([None, pick(DAYS)]),
        "end_date": pick([None, pick(DAYS)]),
        "department_text": pick([None, None, "", "LAB", "CAFÉ", "d\\_5", "a%d"]),
        "search_text": pick([None, None, *SEARCH_TERMS]),
        "is_active": pick([None, None, True, False]),
        "page_no": _pick_usual_or_edge_case(
            rng, pick([None, 1, 2, 3, 11]), 0, 2**31 - 1
        ),
        "page_size": _pick_usual_or_edge_case(rng, pick([None, 1, 3, 7, 100]), 0, 101),
    }
