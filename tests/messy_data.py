"""Generate small test tables with frequent ties, nulls, duplicates and malformed values.

All data is synthetic, including the URLs, signatures and corrupted response bodies.
"""

import json
from datetime import date, datetime, timedelta
from random import Random
from string import ascii_letters
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelworks.operators.snapshots import LOGIN_URL_PARAMETER
from panelworks.schemas import TABLES
from panelworks.sources.sandbox import DEMO_CREDENTIALS
from panelworks.statuses import ERROR_PREFIX

START = datetime(2024, 3, 7)

TAGS = [None, "", " , ,", "a", "A, b ,a", "É,é", "\tb", "家庭,🌟", "￿", 'x "y"']
ZONES = [
    None,
    "",
    "UTC",
    "Asia/Singapore",
    "asia/singapore",
    "Asia/Singapore ",
    "America/New_York",
    "Asia/Nowhere",
]
SIGNUPS = [
    None,
    "unknown",
    "2023-02-29T10:00:00Z",
    "2023-06-09T24:00:00Z",
    "2023-06-09T17:05:00",
    "2023-06-09T17:05:00Z\n",
    "2023-06-09T17:05:00.1234567Z",
    "2023-06-09T17:05:00Z",
    "2023-06-10T03:59:59.999999Z",
    "2023-12-10T04:30:00Z",
    "2024-03-10T02:30:00+08:00",
    "2024-03-09T23:45:00-00:30",
]
URLS = [
    None,
    "",
    "https://panel.example/a",
    "https://panel.example/A",
    "https://panel.example/b ",
]
MESSAGES = [
    None,
    "",
    "begun",
    "it's ''quoted'' %s  ",
    ERROR_PREFIX,
    ERROR_PREFIX.strip(),
    f"{ERROR_PREFIX} Timeout\t after 12.5 s\r\nat line 3",
    f"{ERROR_PREFIX}timeout after 7.25 s",
    f"{ERROR_PREFIX}DÉLAI ٣ dépassé",
    f"{ERROR_PREFIX}{'long ' * 8000}",
]
STATUSES = [1, 1, 1, 1, 2, 2, 2, 2, 3, None, -1, 9]
WEEKEND_FLAGS = [0, 0, 1, 1, 1, 2, None]
TASK_IDS = list(range(-2, 22))
SKEWED_TASK_ID = 3


def generate_tables(seed):
    """Generate rows for every table, as tuples in schema order."""
    random = Random(seed)
    run_log = [_generate_run(random) for _ in range(600)]
    return {
        "api_responses": _generate_responses(random),
        "participant_records": _with_duplicates(
            random, [_generate_record(random, record_id) for record_id in range(160)]
        ),
        "participant_snapshot": _generate_snapshot(random, date(2024, 3, 8))
        + _generate_snapshot(random, date(2024, 3, 6))[:15],
        "snapshot_history": _generate_history(random),
        "run_log": run_log,
        "run_events": _generate_events(random, run_log),
        "ledger_calls": _with_duplicates(
            random, [_generate_call(random, call_id, run_log) for call_id in range(200)]
        ),
        "log_tasks": [
            _generate_task(random, task_id) for task_id in [*TASK_IDS[2:], 90]
        ],
        "gate_rules": _generate_rules(random),
        "gate_requests": [
            _generate_request(random, request_id) for request_id in range(400)
        ],
        "holidays": [
            (None, "undated"),
            *((_day(offset), "day off") for offset in (0, 1, 1, 3, 4, 5, 12, 14)),
        ],
    }


def write(data_dir, tables):
    """Write ``tables`` to ``data_dir`` as Parquet files. Omitted tables are written with no rows."""
    for name, schema in TABLES.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def _day(offset):
    return START.date() + timedelta(offset)


def _generate_timestamp(random):
    minutes = random.choice([0, 0, 10, 30, 60, 90, 150, 151, 180, 600, 1439])
    return START + timedelta(
        random.choice([0, 1, 2, 3, 3, 4, 9]),
        minutes=minutes,
        microseconds=random.random() < 0.2,
    )


def _with_duplicates(random, rows):
    rows_with_duplicates = rows + random.choices(rows, k=len(rows) // 5)
    random.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_parameters(random):
    names = [
        LOGIN_URL_PARAMETER,
        LOGIN_URL_PARAMETER,
        LOGIN_URL_PARAMETER.upper(),
        "locale",
        "reward_tier",
        None,
    ]
    entries = [
        {"id": random.choice(names), "contents": random.choice(URLS)} for _ in range(3)
    ]
    return random.choice(
        [
            None,
            {
                "configuration_parameters": random.choice(
                    [None, [], entries, [None, *entries]]
                )
            },
        ]
    )


def _generate_element(random):
    element = {
        "id": random.choice([*range(12), None, -5, 2**40]),
        "tags": random.choice([*TAGS, ["a", "é"], {"k": [1, None]}, 7, 1.5, True]),
        "time_zone": random.choice(ZONES),
        "created_at": random.choice(SIGNUPS),
        "links": _generate_parameters(random),
        "devices": random.choice([None, [], [{"id": 1}, None]]),
        random.choice(["ID", "points", "a.b", ""]): random.choice([1, 2.5, "x", False]),
    }
    return {key: value for key, value in element.items() if random.random() < 0.9}


def _generate_malformed_element(random):
    mistyped_fields = {
        "id": random.choice(["7", 7.5, 7.0, True, 2**70]),
        "links": "none",
        "devices": {"id": 1},
    }
    malformed_links = {
        "links": {
            "configuration_parameters": [3, {"id": LOGIN_URL_PARAMETER, "contents": 5}]
        }
    }
    return random.choice(
        [
            None,
            5,
            "text",
            [],
            {},
            {**_generate_element(random), **mistyped_fields},
            {"id": 3, **malformed_links},
        ]
    )


def _generate_responses(random):
    def generate_page(element_factory=_generate_element):
        document = {"participants": [element_factory(random) for _ in range(8)]}
        return json.dumps(
            document,
            indent=random.choice([None, 1]),
            ensure_ascii=random.random() < 0.5,
        )

    def generate_without_time_zone(random):
        return {
            key: value
            for key, value in _generate_element(random).items()
            if key != "time_zone"
        }

    invalid_bodies = [
        "",
        "<html>",
        "null",
        generate_page()[:-9],
        f"[{generate_page()}]",
        f"{generate_page()} x",
        generate_page() * 2,
        "{'participants': []}",
    ]
    missing_array_bodies = [
        "{}",
        '{"Participants": []}',
        '{"participants": null}',
        '{"participants": {}}',
        '{"participants": ""}',
    ]
    malformed_page = generate_page(_generate_malformed_element)
    pulls = [
        [(1, 200, generate_page()), (2, 200, ""), (3, 503, generate_page())],
        [
            (1, 200, generate_page()),
            (4, 200, generate_page(_generate_malformed_element)),
        ],
        [
            (page_number, 200, body)
            for page_number, body in enumerate(
                [*missing_array_bodies, *invalid_bodies], 1
            )
        ],
        [
            (page_number, 200, body)
            for page_number, body in enumerate(
                [generate_page(), *missing_array_bodies], 1
            )
        ],
        [(1, 200, generate_page()), (1, 200, '{"participants": []}')],
        [(1, 200, generate_page(generate_without_time_zone))],
        [
            (1, 200, generate_page(generate_without_time_zone)),
            (2, 200, '{"participants": [{"time_zone": null}]}'),
        ],
        [
            (1, 429, ""),
            (1, 200, f" {generate_page()}\n"),
            (2, 200, generate_page()),
            (2, 200, generate_page()),
            (3, 200, malformed_page),
        ],
    ]
    rows = []
    for offset, pull in enumerate(pulls):
        for page_number, status, body in pull:
            epoch = random.choice([None, -1, 1709993399, 1709993399])
            valid_nonce = "".join(random.choices(ascii_letters, k=15))
            nonce = random.choice(
                [None, "", "é" * 15, "家" * 15, "a" * 15 + "\n", valid_nonce]
            )
            signature = DEMO_CREDENTIALS.signature(
                epoch, (nonce or "").replace("家", "?")
            )
            signature = random.choice(
                [signature, signature, signature, signature.upper(), None]
            )
            rows.append(
                (
                    len(rows),
                    _day(offset),
                    page_number,
                    _generate_timestamp(random),
                    epoch,
                    nonce,
                    signature,
                    status,
                    body,
                )
            )
    random.shuffle(rows)
    return rows


def _generate_record(random, record_id):
    devices = [
        {
            "id": random.choice([None, *range(250)]),
            "platform": random.choice([None, "phone"]),
        }
        for _ in range(2)
    ]
    devices = random.choice(
        [None, [], devices, [None, *devices, {**devices[0], "platform": "tablet"}]]
    )
    values = map(random.choice, (TAGS, ZONES, SIGNUPS))
    participant_id = random.randrange(20, 100) if record_id >= 10 else None
    return (
        record_id,
        _generate_timestamp(random),
        participant_id,
        *values,
        _generate_parameters(random),
        devices,
    )


def _generate_snapshot(random, import_date):
    def generate_row(participant_id):
        attribute_rng = Random(participant_id) if random.random() < 0.8 else random
        return (
            import_date,
            participant_id,
            *map(
                attribute_rng.choice,
                (TAGS, ZONES, SIGNUPS, [*URLS, f"own/{participant_id}"]),
            ),
        )

    return _with_duplicates(
        random,
        [
            generate_row(participant_id)
            for participant_id in random.choices([None, *range(40)], k=60)
        ],
    )


def _generate_history(random):
    snapshot_rows = [
        row
        for offset in (-70, -63, -36, -35, -8, -1)
        for row in _generate_snapshot(random, _day(offset))
    ]
    return [*snapshot_rows, (_day(-20), None, "a load without ids", None, None, None)]


def _generate_run(random):
    task_id = SKEWED_TASK_ID if random.random() < 1 / 3 else random.choice(TASK_IDS)
    log_id = str(UUID(int=random.getrandbits(128)))
    return (
        log_id,
        task_id,
        _generate_timestamp(random),
        random.choice(STATUSES),
        random.choice(MESSAGES),
    )


def _generate_events(random, run_log):
    rows = []
    for log_id, task_id, started_at, _, _ in run_log[:30] + [
        _generate_run(random) for _ in range(400)
    ]:
        for seq in random.choice(
            [[0, 1]] * 8
            + [[0], [1], [0, 2], [0, 1, 2, 3], [-1, 0], [1, 70_000, 2**31 - 1]]
        ):
            minutes = (
                random.choice([-1, 0, 1, 2, 3, 10, 30, 30.001, 60, 1500]) if seq else 0
            )
            event_task_id = task_id + (random.random() < 0.03)
            values = (random.choice(STATUSES + [1] * 8), random.choice(MESSAGES[:-1]))
            rows.append(
                (
                    log_id,
                    seq,
                    event_task_id,
                    started_at,
                    started_at + timedelta(minutes=minutes),
                    *values,
                )
            )
    max_event_time = max(row[4] for row in rows)
    for age in (
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=6),
        timedelta(hours=6, microseconds=1),
    ):
        rows.append(
            (
                f"open for {age}",
                0,
                5,
                max_event_time - age,
                max_event_time - age,
                2,
                "begun",
            )
        )
    return _with_duplicates(random, rows)


def _generate_call(random, call_id, run_log):
    log_id = random.choice(run_log[:25])[0]
    arguments = {
        "logTaskID": random.choice([5, -99, 2**40, 2**70, "5", 5.0, None]),
        "statusFlag": random.choice([1, 2, 7, 2**31, "1", True, None]),
        "logMsg": random.choice([*MESSAGES, 5, ["a"]]),
        "logID": random.choice([log_id, log_id, log_id.upper(), "", "unknown", None]),
        "previous": {"logID": log_id, "logMsg": "nested"},
        "logmsg": "miscased",
    }
    valid_json = json.dumps(
        {key: value for key, value in arguments.items() if random.random() < 0.93}
    )
    args = (
        valid_json
        if random.random() < 0.85
        else random.choice(
            [None, "", "null", valid_json[:-1], f"[{valid_json}]", f"{valid_json}}}"]
        )
    )
    return (
        call_id,
        _generate_timestamp(random),
        random.choice(["insert", "update", "update", "UPDATE"]),
        args,
    )


def _generate_task(random, task_id):
    choices = (
        [None, "", "roster 100%"],
        [None, "", "red", "Red"],
        ["daily", "daily", "Daily", None],
        WEEKEND_FLAGS,
    )
    return (task_id, *map(random.choice, choices))


def _generate_rules(random):
    allowed_status_lists = [
        [1],
        [1],
        [1, 3],
        [-1, 1],
        [2, 2],
        [-1],
        [-1, 1, 2, 3],
        [1, 2],
        [],
    ]
    dependencies = [
        (gate_id, random.randrange(-2, gate_id))
        for gate_id in range(4, 19)
        for _ in range(random.randint(1, 3))
    ]
    dependencies += [(gate_id, SKEWED_TASK_ID) for gate_id in (4, 4, 6, 8, 9, 12)]
    dependencies += [
        (15, 17),
        (17, 15),
        (17, 18),
        (18, 17),
        (19, 19),
        (20, 19),
        (21, 77),
    ]
    rules = [
        (gate_id, f"rule {index}", task_id, random.choice(allowed_status_lists))
        for index, (gate_id, task_id) in enumerate(dependencies)
    ]
    return [
        *rules,
        (0, "no task", None, [1]),
        (1, "no list", 0, None),
        (2, "codes", 0, [10, None, 5, 1, -7, 5]),
    ]


def _generate_request(random, request_id):
    ref_date = random.choice(
        [None, date(1969, 12, 27), date(9999, 1, 1), *map(_day, range(-2, 16))]
    )
    return (
        request_id,
        random.choice([*TASK_IDS, 500]),
        ref_date,
        random.choice(WEEKEND_FLAGS),
    )
