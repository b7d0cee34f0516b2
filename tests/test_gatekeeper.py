from datetime import date, datetime, timedelta

import pytest

from panelworks.jobs.gatekeeper import is_holiday, prerequisites_passed
from panelworks.schemas import HOLIDAYS, RUN_LOG
from tests.compare import frame

DAY = datetime(2022, 4, 29)
RULES = {
    "upload": {"logTaskID": 88, "allowedStatus": [1, 3]},
    "check": {"logTaskID": 89, "allowedStatus": [1]},
}


def ledger(spark, *runs):
    """Build a run log DataFrame from (task ID, hour offset from DAY, status) tuples."""
    records = [
        (f"run {i}", task, DAY + timedelta(hours=hours), status)
        for i, (task, hours, status) in enumerate(runs)
    ]
    return frame(spark, RUN_LOG, *records)


@pytest.mark.parametrize(
    ("day", "answers"),
    [
        ("2022-04-28", [False, False]),
        ("2022-04-30", [False, True]),
        ("2022-05-01", [True, True]),
    ],
)
def test_weekends_are_holidays_only_with_include_weekend(spark, day, answers):
    holidays_df = frame(
        spark, HOLIDAYS, (date(2022, 5, 1), "May Day"), (None, "undated")
    )
    assert [
        is_holiday(holidays_df, day, include_weekend) for include_weekend in (0, 1)
    ] == answers


@pytest.mark.parametrize("switch", [2, None, "1"])
def test_include_weekend_must_be_0_or_1(spark, switch):
    with pytest.raises(ValueError, match="include_weekend"):
        is_holiday(frame(spark, HOLIDAYS), "2022-04-30", switch)


@pytest.mark.parametrize(
    ("runs", "passed"),
    [
        ([(88, 0, 3), (89, 23.9, 1)], True),
        ([(88, 1, 2), (88, 2, 1), (89, 1, 1)], True),
        ([(88, 1, 1), (88, 2, 2), (89, 1, 1)], False),
        ([(88, 1, 1), (89, 1, 3)], False),
        ([(88, 1, 1), (89, 24, 1)], False),
    ],
)
def test_prerequisites_use_latest_run_of_day(spark, runs, passed):
    assert prerequisites_passed(ledger(spark, *runs), DAY.date(), RULES) is passed


def test_previous_day_success_counts_only_in_as_of_mode(spark):
    runs_df = ledger(spark, (88, 1, 1), (89, -1, 1), (89, 24, 2))
    assert [
        prerequisites_passed(runs_df, "2022-04-29", RULES, mode)
        for mode in ("same_day", "as_of")
    ] == [False, True]


@pytest.mark.parametrize(
    ("allowed", "passed"), [([], True), ([[-1]], True), ([[1]], False), ([[]], False)]
)
def test_prerequisites_for_task_with_no_runs(spark, allowed, passed):
    rules = {
        "rule": {"logTaskID": 5, "allowedStatus": statuses} for statuses in allowed
    }
    assert prerequisites_passed(ledger(spark), DAY.date(), rules) is passed


@pytest.mark.parametrize(
    ("rule", "error"),
    [
        ({"allowedStatus": [1]}, "logTaskID not found in broken"),
        ({"logTaskID": 5}, "allowedStatus not found in broken"),
        (
            {"logTaskID": 5, "allowedStatus": [4, 1, 0, 4]},
            "Invalid allowedStatus 0,4 in broken",
        ),
    ],
)
def test_invalid_rule_raises_value_error(spark, rule, error):
    with pytest.raises(ValueError, match=error):
        prerequisites_passed(ledger(spark), DAY.date(), {**RULES, "broken": rule})
