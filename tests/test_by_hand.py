"""Test jobs against hand-computed results for ties, nulls and boundary values. Calls and responses are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from panelworks.operators.snapshots import LOGIN_URL_PARAMETER
from panelworks.plans.index import JOBS
from tests import messy_data
from tests.compare import rows

# Dates in March 2024, keyed by day of month. The 4th and the 11th are Mondays.
D = {day: date(2024, 3, day) for day in range(1, 32)}


def at(day, hour=0, minute=0, second=0, microsecond=0):
    return datetime(2024, 3, day, hour, minute, second, microsecond)


def update(call_id, hour, log_id, status, message, kind="update"):
    args = {"logTaskID": None, "statusFlag": status, "logMsg": message, "logID": log_id}
    return (call_id, at(5, hour), kind, json.dumps(args))


def make_close_event(log_id, task_id, started_at, ended_at):
    return (log_id, 1, task_id, started_at, ended_at, 1)


def response(response_id, day, page, participant_ids, status=200):
    body = json.dumps(
        {"participants": [{"id": participant_id} for participant_id in participant_ids]}
    )
    return (response_id, D[day], page, at(day), None, None, None, status, body)


def record(record_id, hour, participant_id, tags=None, url=None, devices=None):
    links = {"configuration_parameters": [{"id": LOGIN_URL_PARAMETER, "contents": url}]}
    device_structs = devices and [
        device and {"id": device[0], "platform": device[1]} for device in devices
    ]
    return (
        record_id,
        at(21, hour),
        participant_id,
        tags,
        None,
        None,
        links,
        device_structs,
    )


TWELVE_RUNS = [(f"run {index:02}", 1, at(4, index // 2)) for index in range(12)]
PANEL = [
    (D[4], 1),
    (D[4], 1),
    (D[4], 2),
    (D[11], 1),
    (D[11], 3),
    (D[18], None),
    (D[25], 2),
    (D[25], 4),
]
HOLIDAYS = [(D[8], "a Friday"), (D[8], "again"), (D[11], "a Monday"), (None, "undated")]

# Maps each job name to (input tables, complete expected output).
CASES = {
    "close_runs": (
        {
            "run_log": [(log_id, 7, at(4), 2, "begun") for log_id in ("a", "b", "c")],
            "ledger_calls": [
                update(9, 1, "a", 2, "earlier"),
                update(2, 2, "a", 3, "loses the tie"),
                *[update(3, 2, "A", 1, " it's ''done'' ")] * 2,
                update(4, 1, "b", "1", 5),
                update(5, 1, "c", 1, "other kind", kind="Update"),
                update(6, 1, "unknown", 1, "no such run"),
                update(7, 1, None, 1, "no id"),
            ],
        },
        [
            ("a", 7, at(4), 1, " it's ''done'' ", True),
            ("b", 7, at(4), None, None, True),
            ("c", 7, at(4), 2, "begun", False),
        ],
    ),
    "latest_task_status_as_of": (
        {
            "run_log": [
                ("B", 1, at(5, 23, 59, 59, 999999), 1),
                ("a", 1, at(5, 23, 59, 59, 999999)),
                ("c", 1, at(8), 2),
            ],
            "gate_requests": [
                (1, 9, D[4]),
                (2, 9, D[5]),
                (3, 8, D[5]),
                (4, 9, D[7]),
                (5, 9, D[8]),
                (6, 9, None),
            ],
        },
        [
            (1, D[5], "a", None, D[5]),
            (1, D[7], "a", None, D[5]),
            (1, D[8], "c", 2, D[8]),
        ],
    ),
    "recent_runs": (
        {"run_log": [*TWELVE_RUNS, ("other", 2, at(9), 5, "newest")]},
        [
            ("other", 2, at(9), 5, "newest", 1),
            *((*TWELVE_RUNS[index], None, None, 13 - index) for index in range(3, 12)),
        ],
    ),
    "recent_runs_per_task": (
        {"run_log": [*TWELVE_RUNS, ("other", 2, at(1))]},
        [
            ("other", 2, at(1), None, None, 1),
            *((*TWELVE_RUNS[index], None, None, 12 - index) for index in range(2, 12)),
        ],
    ),
    "gate_blockers": (
        {
            "gate_rules": [
                (10, "a", 1, [1]),
                (10, "b", 1, [1, 3]),
                (10, "c", 2, [1]),
                (11, "a", 3, [-1]),
                (12, "a", 4, [0]),
            ],
            "gate_requests": [
                (1, 10, D[4]),
                (2, 10, D[4]),
                (3, 10, D[5]),
                (4, 11, D[4]),
                (5, 12, D[4]),
                (6, 10, None),
            ],
            "run_log": [("a", 1, at(4), 3), ("b", 2, at(4), 1), ("c", 3, at(4), None)],
        },
        [(1, 2, 2, 1, 1), (2, 2, 1, 0, 1), (3, 1, 0, 0, 0)],
    ),
    "gate_open_times": (
        {
            "gate_rules": [
                (10, "a", 1, [1]),
                (10, "b", 2, [1]),
                (11, "a", 1, [-1]),
                (12, "a", 3, [1]),
                (13, "a", None, [1]),
            ],
            "gate_requests": [(gate_id, gate_id, D[4]) for gate_id in range(10, 15)],
            "run_log": [
                ("a", 1, at(4, 1), 1),
                ("b", 1, at(4, 2), 2),
                ("c", 2, at(4, 2), 1),
                ("d", 1, at(4, 3), 1),
                ("e", 2, at(4, 4), 2),
                ("f", 3, at(4, 5), 1),
                ("g", 3, at(4, 5), 2),
                ("h", 3, at(3, 23), 1),
            ],
        },
        [(10, D[4], at(4, 3)), (11, D[4], at(4)), (12, D[4], None), (14, D[4], at(4))],
    ),
    "gate_violations": (
        {
            "gate_rules": [
                (10, "after 1", 1, [1]),
                (11, "after 1", 1, [1]),
                (11, "broken", 1, None),
            ],
            "run_log": [
                ("yesterday", 1, at(3, 23), 1),
                ("good", 1, at(4, 1), 1),
                ("x", 1, at(4, 3), 1),
                ("y", 1, at(4, 3)),
                ("together", 10, at(4, 1)),
                ("fine", 10, at(4, 2)),
                ("late", 10, at(4, 4)),
                ("unjudged", 11, at(4)),
            ],
        },
        [("late", "after 1", 10, 1, "y", -1), ("together", "after 1", 10, 1, None, -1)],
    ),
    "closed_gate_reasons": (
        {
            "gate_rules": [
                (1, "b", 88, [3, 1]),
                (1, "Z", 89, []),
                (1, "met", 88, [2]),
                (3, "open", 88, [2]),
                (2, "a", 88, [1]),
                (2, "b", None, None),
                (2, "c", 88, [7]),
            ],
            "gate_requests": [
                (1, 1, D[4]),
                (2, 1, D[4]),
                (3, 2, D[4]),
                (4, 2, None),
                (5, 3, D[4]),
                (6, 4, D[4]),
            ],
            "run_log": [("a", 88, at(4), 1), ("b", 88, at(4), 2)],
        },
        [
            (
                1,
                D[4],
                "unmet rule",
                "LogTask 'Z' : 89 logStatus -1 does not match with allowed status: []!\n"
                "LogTask 'b' : 88 logStatus 2 does not match with allowed status: [3, 1]!",
            ),
            (2, D[4], "invalid rule", "logTaskID not found in b!"),
        ],
    ),
    "catch_up_plan": (
        {
            "log_tasks": [
                *((task_id, "", "", "daily", 0) for task_id in range(1, 10)),
                (10, "", "", "daily", 1),
                (11,),
            ],
            "run_log": [
                (f"run {task_id}", task_id, at(9), {2: None, 8: 3}.get(task_id, 2))
                for task_id in (*range(1, 9), 10, 11)
            ],
            "gate_rules": [
                (2, "after 1", 1, [1]),
                (3, "after 2", 2, [1]),
                (3, "after 8", 8, [3]),
                (4, "while 1 fails", 1, [2]),
                (5, "after 2", 2, [1]),
                (5, "while 1 fails", 1, [2]),
                (6, "itself", 6, [1]),
                (7, "broken", 1, [1, 9]),
            ],
        },
        [
            (D[9], task_id, -1 if task_id == 2 else 2, run_order)
            for task_id, run_order in enumerate([1, 2, 3, 1, None, None, None], 1)
        ],
    ),
    "next_working_day": (
        {
            "holidays": HOLIDAYS,
            "gate_requests": [
                (1, 0, D[8], 0),
                (2, 0, D[8], 1),
                (3, 0, D[12], 1),
                (4, 0, D[8], 2),
                (5, 0, None, 1),
            ],
        },
        [
            (1, D[8], D[9], D[7], 1),
            (2, D[8], D[12], D[7], 4),
            (3, D[12], D[12], D[7], 0),
            (4, D[8], None, None, None),
            (5, None, None, None, None),
        ],
    ),
    "missed_runs": (
        {
            "holidays": HOLIDAYS,
            "log_tasks": [
                (1, "", "", "daily", 1),
                (2, "", "", "daily", 2),
                (3, "", "", "daily"),
                (4, "", "", "Daily"),
            ],
            "run_log": [
                ("a", 1, at(6)),
                ("b", 1, at(9)),
                ("c", 2, at(10)),
                ("d", 4, at(1)),
                ("e", 5, at(12)),
            ],
        },
        [(1, D[7], D[6]), (1, D[12], D[9]), (2, D[11], D[10]), (2, D[12], D[10])],
    ),
    "task_freshness": (
        {
            "holidays": HOLIDAYS,
            "log_tasks": [(1, "", "", "", 1), (2, "", "", "", 0), (3,), (4,), (5,)],
            "run_log": [
                *((f"good {task_id}", task_id, at(7, 9), 1) for task_id in (1, 2, 3)),
                ("same time", 1, at(7, 9), 2),
                ("later", 1, at(7, 10)),
                ("never good", 4, at(1), 3),
                ("x", 9, at(12)),
            ],
        },
        [
            (1, at(7, 9), 1, 1),
            (2, at(7, 9), 0, 3),
            (3, at(7, 9), 0, 5),
            (4, None, 1, None),
            (5, None, 0, None),
        ],
    ),
    "ledger_integrity_audit": (
        {
            "log_tasks": [(1,)],
            "run_log": [("exported", 1, at(4))],
            "run_events": [
                *[("sound", seq, 1, at(4), at(4), 2) for seq in (0, 1, 1)],
                ("exported", 1, 1, at(4), at(4), 1),
                ("EXPORTED", 1, 1, at(4), at(4), None),
                ("bad", 0, 1, at(4), at(4, 2), 2),
                *[("bad", 2, 5, at(4), at(4, 1), 3)] * 2,
            ],
        },
        [
            *[("EXPORTED", problem, 1) for problem in ("bad_status", "never_opened")],
            *[
                ("bad", problem, 2)
                for problem in (
                    "identity_changed",
                    "seq_gap",
                    "time_reversed",
                    "unknown_task",
                )
            ],
        ],
    ),
    "task_failure_trend": (
        {
            "run_log": [
                ("a", 1, at(1), 2),
                ("b", 1, at(1, 23)),
                ("c", 1, at(7), 2),
                ("d", 1, at(7), 3),
                ("e", 1, at(8), 1),
            ],
        },
        [
            (1, D[1], 2, 1, 2, 1, 0.5),
            (1, D[7], 2, 1, 4, 2, 0.5),
            (1, D[8], 1, 0, 3, 1, 1 / 3),
        ],
    ),
    "outage_episodes": (
        {
            "run_log": [
                ("a", 1, at(1), 2),
                ("b", 1, at(1, 1), 3),
                ("c", 1, at(1, 2), 2),
                ("d", 1, at(1, 2, 0, 0, 500000), 1),
                ("e", 1, at(5), 2),
                ("f", 1, at(5), 1),
                ("g", 1, at(5), 2),
                ("h", 1, at(6)),
            ]
        },
        [
            ("a", 1, at(1), 2, at(1, 2, 0, 0, 500000), 7200.5),
            ("e", 1, at(5), 1, at(5), 0),
            ("g", 1, at(5), 1, None, None),
        ],
    ),
    "overlapping_runs": (
        {
            "run_events": [
                *[make_close_event("a", 1, at(4, 1), at(4, 3))] * 2,
                make_close_event("b", 1, at(4, 1), at(4, 2)),
                make_close_event("next", 1, at(4, 3), at(4, 4)),
                make_close_event("instant", 1, at(4, 2), at(4, 2)),
                make_close_event("other task", 2, at(4), at(5)),
                ("never closed", 0, 1, at(4), at(5), 2),
            ]
        },
        [("a", 1, at(4, 1), 1, at(4, 2)), ("b", 1, at(4, 1), 1, at(4, 3))],
    ),
    "peak_concurrency": (
        {
            "run_events": [
                *[make_close_event("long", 1, at(4, 0, 30), at(4, 3))] * 2,
                make_close_event("a", 2, at(4, 2), at(4, 2, 10)),
                make_close_event("b", 3, at(4, 2, 10), at(4, 2, 10, 0, 250000)),
                make_close_event("backwards", 1, at(4, 2), at(4, 1)),
            ]
        },
        [(at(4), 1, 1, 1800), (at(4, 1), 1, 1, 3600), (at(4, 2), 3, 2, 4200.25)],
    ),
    "pull_completeness": (
        {
            "api_responses": [
                response(1, 4, 1, [9], 500),
                response(2, 4, 1, [1, 1, 2, "3"]),
                response(3, 4, 2, [2, None]),
                response(4, 4, 4, []),
                response(5, 4, 5, [7]),
                response(6, 4, 5, [7], 429),
                response(7, 5, 2, [], 401),
            ]
        },
        [(D[4], 3, 2, 6, 2, 2, 1), (D[5], 0, 2, 0, 0, 0, 0)],
    ),
    "snapshot_diff": (
        {
            "participant_snapshot": [
                (D[8], 1, "a"),
                (D[8], 1, "B"),
                (D[1], 1, "z"),
                (D[8], 2),
                (D[8], 3),
                (D[8], None),
            ],
            "participant_records": [
                record(9, 1, 1, "earlier"),
                record(1, 2, 1, "loses the tie"),
                record(2, 2, 1, "a"),
                record(3, 1, 2, "", "url"),
                record(4, 1, 4),
                record(5, 1, None),
            ],
        },
        [(2, "changed", "tags,profile_url"), (3, "removed", None), (4, "added", None)],
    ),
    "snapshot_quality": (
        {
            "snapshot_history": [
                *(
                    (D[day], participant_id, "", "", "", "url")
                    for day, row_count in ((4, 10), (18, 11))
                    for participant_id in range(row_count)
                ),
                (D[25], 1),
                (D[25], 1),
                (D[25], 2),
                (D[25], 2, None, None, None, ""),
                (D[25], None),
                (D[25], None),
            ]
        },
        [
            (D[4], 10, 0, 0, 10, 0, 0, None, False),
            (D[18], 11, 0, 0, 11, 0, 0, 10, False),
            (D[25], 6, 2, 6, 2, 2, 1, 11, True),
        ],
    ),
    "shared_login_urls": (
        {
            "snapshot_history": [
                (D[day], participant_id, None, None, None, url)
                for url, occurrences in {
                    "at once": [(4, 2), (4, 1), (11, 1), (11, 1), (18, None)],
                    "in turn": [(4, 5), (11, 6)],
                    "In turn": [(4, 7)],
                    "": [(4, 8), (4, 9)],
                }.items()
                for day, participant_id in occurrences
            ]
        },
        [("at once", 2, 1, D[4], D[11], 1), ("in turn", 2, 5, D[4], D[11], 0)],
    ),
    "participant_history": (
        {
            "snapshot_history": [
                (D[1], 1, ""),
                (D[1], 1),
                (D[4], 1, ""),
                (D[11], 1),
                (D[18], None),
                (D[25], 1),
            ]
        },
        [
            (1, *version, None, None, None)
            for version in [
                (1, D[1], D[11], ""),
                (2, D[11], D[18], None),
                (3, D[25], None, None),
            ]
        ],
    ),
    "panel_churn": (
        {"snapshot_history": PANEL},
        [
            (D[4], 2, 2, 0, 0, 0),
            (D[11], 2, 1, 1, 0, 1),
            (D[18], 0, 0, 0, 0, 2),
            (D[25], 2, 1, 0, 1, 0),
        ],
    ),
    "cohort_retention": (
        {"snapshot_history": PANEL},
        [
            (D[4], D[4], 2, 2, 1),
            (D[4], D[11], 2, 1, 0.5),
            (D[4], D[18], 2, 0, 0),
            (D[4], D[25], 2, 1, 0.5),
            (D[11], D[11], 1, 1, 1),
            (D[11], D[18], 1, 0, 0),
            (D[11], D[25], 1, 0, 0),
            (D[25], D[25], 1, 1, 1),
        ],
    ),
    "participant_devices": (
        {
            "participant_records": [
                record(1, 1, 1, devices=[(70, "older record")]),
                record(
                    2,
                    1,
                    1,
                    devices=[
                        None,
                        (None, "no id"),
                        (71, None),
                        (71, "again"),
                        (72, "ios"),
                    ],
                ),
                *[record(3, 1, 2, devices=[(72, "android")])] * 2,
                record(4, 1, None, devices=[(72, "nobody's")]),
                record(5, 1, 3, devices=[]),
                record(6, 1, 4),
            ]
        },
        [(1, 71, 3, None, 1), (1, 72, 5, "ios", 2), (2, 72, 1, "android", 2)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {
        name: messy_data.write(tmp_path_factory.mktemp(name), tables)
        for name, (tables, _) in CASES.items()
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(
            lambda job, data_dir: rows(job(spark, data_dir)),
            JOBS[name],
            data_dirs[name],
        )
        for name in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][1]
