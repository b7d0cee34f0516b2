"""Declared schemas of the stored tables. Timestamps have no time zone and are interpreted as UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Partition column of a date-partitioned ledger: the run's start date.
LEDGER_PARTITION_COLUMN = "started_on"


class ColumnMismatchError(ValueError):
    """Raised when the columns of input rows or files don't match the table's schema."""


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARTICIPANT = struct(id=BIGINT, tags=STRING, time_zone=STRING, created_at=STRING)
SNAPSHOT = struct(struct(import_date=DATE), PARTICIPANT, profile_url=STRING)

# The snapshot's participant attribute columns, in tie-breaking order.
PARTICIPANT_VALUE_COLUMNS = ("tags", "time_zone", "created_at", "profile_url")

API_RESPONSES = struct(
    response_id=BIGINT,
    pull_date=DATE,
    page=INT,
    requested_at=TIMESTAMP,
    signed_epoch=BIGINT,
    nonce=STRING,
    signature=STRING,
    http_status=INT,
    body=STRING,
)
PARTICIPANT_RECORDS = struct(
    struct(record_id=BIGINT, fetched_at=TIMESTAMP),
    PARTICIPANT,
    links=struct(
        configuration_parameters=ArrayType(struct(id=STRING, contents=STRING))
    ),
    devices=ArrayType(struct(id=BIGINT, platform=STRING)),
)
RUN_LOG = struct(
    log_id=STRING, task_id=BIGINT, started_at=TIMESTAMP, status=INT, message=STRING
)
RUN_EVENTS = struct(
    log_id=STRING,
    seq=INT,
    task_id=BIGINT,
    started_at=TIMESTAMP,
    logged_at=TIMESTAMP,
    status=INT,
    message=STRING,
)
LEDGER_CALLS = struct(
    call_id=BIGINT, called_at=TIMESTAMP, call_kind=STRING, args=STRING
)
LOG_TASKS = struct(
    task_id=BIGINT, task_name=STRING, team=STRING, cadence=STRING, include_weekend=INT
)
GATE_RULES = struct(
    gate_id=BIGINT, rule_name=STRING, task_id=BIGINT, allowed_status=ArrayType(INT)
)
GATE_REQUESTS = struct(
    request_id=BIGINT, gate_id=BIGINT, ref_date=DATE, include_weekend=INT
)
HOLIDAYS = struct(holiday_date=DATE, holiday_name=STRING)

TABLES = {
    "api_responses": API_RESPONSES,
    "participant_records": PARTICIPANT_RECORDS,
    "participant_snapshot": SNAPSHOT,
    "snapshot_history": SNAPSHOT,
    "run_log": RUN_LOG,
    "run_events": RUN_EVENTS,
    "ledger_calls": LEDGER_CALLS,
    "log_tasks": LOG_TASKS,
    "gate_rules": GATE_RULES,
    "gate_requests": GATE_REQUESTS,
    "holidays": HOLIDAYS,
}
