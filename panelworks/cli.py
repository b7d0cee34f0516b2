"""Command-line interface: run ``python -m panelworks``, or pass ``panelworks/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelworks.functions.times import day_of
from panelworks.jobs.gatekeeper import evaluate_gates
from panelworks.jobs.participant_import import (
    PullRejectedError,
    import_from_api,
    import_pull,
)
from panelworks.jobs.run_ledger import RunLedger
from panelworks.plans.index import JOBS
from panelworks.schemas import API_RESPONSES, LEDGER_PARTITION_COLUMN, TABLES
from panelworks.session import build_session
from panelworks.signing import Credentials
from panelworks.sources.catalog import DATABASES, query_database
from panelworks.sources.datasets import (
    read_partitioned_ledger,
    read_table,
    read_tables,
    require_columns,
    write_partitioned_ledger,
)
from panelworks.sources.jdbc import Database, JdbcTable, sql_scan
from panelworks.sources.landing import read_body_files, read_landed_responses
from panelworks.sources.paging import Pagination, Service
from panelworks.sources.parquet import ParquetTable
from panelworks.sources.rest import PARTICIPANT_PARAMETERS, Endpoint
from panelworks.streaming.ledger import HourlyOutcomes, LedgerState, OverdueRuns
from panelworks.streaming.participants import ParticipantState, ResponseIngest
from panelworks.streaming.runs import FailureBursts, GateVerdicts
from panelworks.workspace import cleanup_intermediates

# Stream name -> (job class, table that defines the input schema, required static tables).
STREAMS = {
    "response_ingest": (ResponseIngest, "api_responses", ()),
    "participant_state": (ParticipantState, "participant_records", ()),
    "ledger_state": (LedgerState, "run_events", ()),
    "overdue_runs": (OverdueRuns, "run_events", ()),
    "hourly_outcomes": (HourlyOutcomes, "run_events", ("log_tasks",)),
    "gate_verdicts": (GateVerdicts, "run_log", ("gate_rules",)),
    "failure_bursts": (FailureBursts, "run_log", ()),
}
EXIT_CODES = {"run": 0, "skip": 10, "wait": 11, "invalid": 12}


def list_jobs(args: argparse.Namespace) -> int:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def run_job(args: argparse.Namespace) -> int:
    """Run a built-in job on a data folder."""
    job = JOBS[args.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": args.output} if writes_tables else {}
    return _output_result(job(build_session(), args.data, **options), args.output)


def run_query(args: argparse.Namespace) -> int:
    """Run a Spark SQL query on the tables in a data folder."""
    return _output_result(
        query_database(build_session(), args.data, args.database, args.query),
        args.output,
    )


def scan_database(args: argparse.Namespace) -> int:
    """Run a query on the database at PANELWORKS_JDBC_URL."""
    return _output_result(
        sql_scan(_get_database(build_session()), args.query, args.slice_column),
        args.output,
    )


def show_table(args: argparse.Namespace) -> int:
    """Print the first rows of a job's output table."""
    return _output_result(ParquetTable(build_session(), args.table).read(), None)


def list_expirable(args: argparse.Namespace) -> int:
    """Print the paths in an output table that its latest versions no longer reference."""
    for path in ParquetTable(build_session(), args.table).expirable(args.keep):
        print(path)
    return 0


def import_participants(args: argparse.Namespace) -> int:
    """Run the participant import. Exits with 1 if the pull is rejected."""
    spark = build_session()
    ledger = RunLedger(spark, args.ledger)
    target = (
        ParquetTable(spark, args.target)
        if args.target
        else JdbcTable(_get_database(spark), args.sql_table)
    )
    try:
        if args.url:
            credentials = Credentials(
                os.environ["PANELWORKS_API_KEY"], os.environ["PANELWORKS_API_SECRET"]
            )
            parameters = {name: getattr(args, name) for name in PARTICIPANT_PARAMETERS}
            service = Service(
                Endpoint(
                    args.url,
                    credentials,
                    parameters,
                    page_parameter=args.page_parameter,
                )
            )
            rows_loaded = import_from_api(
                service,
                target,
                ledger,
                args.date,
                Pagination(args.pages, args.single_request),
            )
        else:
            rows_loaded = import_pull(
                lambda: _read_saved_responses(spark, args), target, ledger, args.date
            )
    except PullRejectedError as error:
        print(f"pull rejected: {error}", file=sys.stderr)
        return 1
    print(f"loaded {rows_loaded} rows")
    return 0


def ask_gate(args: argparse.Namespace) -> int:
    """Decide whether a task may start. Exits with 0 to run, 10 to skip, 11 to wait, 12 if invalid."""
    spark = build_session()
    rules, holidays = read_tables(spark, args.data, "gate_rules", "holidays")
    run_log = read_partitioned_ledger(spark, args.data)
    if args.ledger:
        ledger_runs_df = (
            RunLedger(spark, args.ledger)
            .runs()
            .withColumn(LEDGER_PARTITION_COLUMN, day_of("started_at"))
        )
        run_log = run_log.unionByName(ledger_runs_df.select(run_log.columns))
    decision = evaluate_gates(
        args.task,
        args.date,
        int(args.skip_weekends),
        rules,
        run_log,
        holidays,
        args.mode,
    )
    print(*filter(None, [decision.action, decision.explanation]), sep="\n")
    return EXIT_CODES[decision.action]


def date_ledger(args: argparse.Namespace) -> int:
    """Copy the ledger from one data folder to another, partitioned by day."""
    write_partitioned_ledger(read_table(build_session(), args.data, "run_log"), args.to)
    return 0


def run_stream(args: argparse.Namespace) -> int:
    """Run a streaming job over a landing folder of Parquet files."""
    spark = build_session()
    job_class, schema_name, static_tables = STREAMS[args.stream]
    if static_tables and not args.data:
        raise SystemExit(f"{args.stream} needs --data for {', '.join(static_tables)}")
    job = job_class(spark, args.output, *read_tables(spark, args.data, *static_tables))
    reader = spark.readStream.schema(TABLES[schema_name]).option(
        "maxBytesPerTrigger", args.batch_bytes
    )
    job.start(reader.parquet(args.source), args.once).awaitTermination()
    return 0


def _read_saved_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.landing:
        return read_landed_responses(spark, args.landing)
    if args.body_files:
        return read_body_files(spark, args.body_files)
    require_columns(spark, args.responses, "api_responses")
    return spark.read.schema(API_RESPONSES).parquet(args.responses)


def _get_database(spark: SparkSession) -> Database:
    credentials = {
        name: os.environ.get(f"PANELWORKS_JDBC_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        spark,
        os.environ["PANELWORKS_JDBC_URL"],
        {name: value for name, value in credentials.items() if value},
    )


def _output_result(result_df: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        ParquetTable(result_df.sparkSession, f"{output_dir}/result").replace(result_df)
    else:
        result_df.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelworks")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, data: bool = False, output: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if data:
            subparser.add_argument(
                "--data", required=True, help="folder of <table>.parquet inputs"
            )
        if output:
            subparser.add_argument(
                "--output",
                help="folder for written tables; without it, the first rows are printed",
            )
        return subparser

    add_command("list", list_jobs)
    add_command("run", run_job, data=True, output=True).add_argument(
        "job", choices=JOBS, metavar="job"
    )
    add_command("show", show_table).add_argument("table")
    add_command("date-ledger", date_ledger, data=True).add_argument(
        "--to", required=True, help="the new data folder"
    )

    expirable_parser = add_command("expirable", list_expirable)
    expirable_parser.add_argument("table")
    expirable_parser.add_argument(
        "--keep", type=int, default=10, help="versions that must stay readable"
    )

    sql_parser = add_command("sql", run_query, data=True, output=True)
    sql_parser.add_argument("--database", choices=DATABASES, default="ledger")
    sql_parser.add_argument("query")

    scan_parser = add_command("scan", scan_database, output=True)
    scan_parser.add_argument(
        "--slice-column",
        help="integer or date column of the result by which to read in parallel",
    )
    scan_parser.add_argument("query")

    import_parser = add_command("import", import_participants)
    source_group = import_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url",
        help="live API; signs with PANELWORKS_API_KEY and PANELWORKS_API_SECRET",
    )
    source_group.add_argument("--responses", help="Parquet table of saved responses")
    source_group.add_argument("--landing", help="landing folder of JSON lines")
    source_group.add_argument(
        "--body-files", help="folder of pull_date=<day>/<page>.json bodies"
    )
    target_group = import_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--target", help="folder of the Parquet table to replace")
    target_group.add_argument(
        "--sql-table", help="existing table in the database at PANELWORKS_JDBC_URL"
    )
    import_parser.add_argument(
        "--ledger", required=True, help="folder of the run ledger and outbox"
    )
    import_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="default: the newest saved pull, or today for --url",
    )
    request_group = import_parser.add_argument_group("requests to --url")
    for name, default in PARTICIPANT_PARAMETERS.items():
        request_group.add_argument(
            f"--{name.replace('_', '-')}", default=default, help="default: %(default)s"
        )
    request_group.add_argument(
        "--page-parameter",
        default="page",
        help="the parameter that carries the page number",
    )
    pagination_group = request_group.add_mutually_exclusive_group()
    pagination_group.add_argument(
        "--pages",
        type=int,
        help="how many there are; default: ask until 8 in a row bring nothing new",
    )
    pagination_group.add_argument(
        "--single-request",
        action="store_true",
        help="ask once, for use with a large --per-page",
    )

    gate_parser = add_command("gate", ask_gate, data=True)
    gate_parser.add_argument("--task", type=int, required=True)
    gate_parser.add_argument("--date", type=date.fromisoformat, default=date.today())
    gate_parser.add_argument(
        "--ledger", help="folder of a run ledger whose runs count too"
    )
    gate_parser.add_argument("--skip-weekends", action="store_true")
    gate_parser.add_argument(
        "--mode", choices=("same_day", "as_of"), default="same_day"
    )

    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("--source", required=True)
    stream_parser.add_argument(
        "--output", required=True, help="folder for the tables and the saved progress"
    )
    stream_parser.add_argument(
        "--data", help="folder of the static tables, for the streams that join one"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, default=1 << 33, help="input to take per batch"
    )
    stream_parser.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there have been read",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelworks").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        return args.handler(args)
    finally:
        cleanup_intermediates()
