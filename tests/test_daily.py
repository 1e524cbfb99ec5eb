"""End-to-end tests for the daily job and the CLI that operates on its warehouse."""

import json
from datetime import date

import pytest
from shiftlake.cli import main
from shiftlake.sources import tables
from tests.building import to_csv, drop, employee, punch

FIRST_FILES = {
    "employee_1.csv": to_csv(employee("001"), delimiter="|"),
    "timesheet_1.csv": to_csv(punch("001"), punch("002"), punch("002", end="late")),
}
LATER_FILES = {
    "employee_2.csv": to_csv(
        employee("002", job_title="Porter"), employee("003", dob="")
    ),
    "timesheet_2.csv": to_csv(
        punch("001", department_name="Ward", hours_worked="25"), punch("003")
    ),
    "timesheet_3.csv": "shoe_size\n9\n",
}


def test_cli_applies_changes_from_json(warehouse, tmp_path, capsys):
    warehouse.create(tables.DIM_EMPLOYEES)
    base_request = {"requested_at": "2026-02-02T09:00:00", "client_employee_id": "001"}
    new_hire = {"fullname": "Bo", "hire_date": "2026-01-01"}
    requests = [
        base_request | {"request_id": 1, "change_kind": "delete"},
        base_request | {"request_id": 2, "change_kind": "create", **new_hire},
    ]
    path = tmp_path / "requests.json"
    path.write_text("\n".join(map(json.dumps, requests)))
    assert main(["apply-changes", warehouse.root, str(path), "--format", "json"]) == 0
    assert "not_found" in capsys.readouterr().out
    assert warehouse.read(tables.DIM_EMPLOYEES).first().fullname == "Bo"
