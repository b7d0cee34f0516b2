"""Holidays, weekends and working days.

``include_weekend`` is a flag on tasks and requests: 0 treats only holidays as days off, and 1 adds
Saturdays and Sundays. The holiday table is deduplicated by date, which bounds its size, and then
broadcast, so the input rows are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.times import day_of, floor_div
from panelworks.operators.dates import broadcast_days, sorted_dates
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.ledger import last_ledger_day
from panelworks.statuses import SUCCESS
from panelworks.workspace import materialize

INCLUDE_WEEKEND_VALUES = (0, 1)

_REFERENCE_MONDAY = "DATE '1970-01-05'"


def is_valid_weekend_flag() -> Column:
    return F.coalesce(
        F.col("include_weekend").isin(*INCLUDE_WEEKEND_VALUES), F.lit(False)
    )


def is_weekend(date_col: Column | str) -> Column:
    return F.weekday(date_col) >= 5


def holiday_flag(
    df: DataFrame,
    date_col: str,
    holidays: DataFrame,
    include_weekend: int | str = "include_weekend",
) -> DataFrame:
    """Add ``is_holiday`` for ``date_col``, and the ``reason``: 'holiday' or 'weekend'.

    ``include_weekend`` is either a constant flag for all rows or a column name. ``is_holiday`` is null
    where the date is null or the row's flag is neither 0 nor 1.
    """
    if (
        not isinstance(include_weekend, str)
        and include_weekend not in INCLUDE_WEEKEND_VALUES
    ):
        raise ValueError(f"include_weekend must be 0 or 1, not {include_weekend!r}")
    weekend_flag = (
        F.col(include_weekend)
        if isinstance(include_weekend, str)
        else F.lit(int(include_weekend))
    )
    holiday_dates = holidays.select(F.col("holiday_date").alias("_holiday")).distinct()
    reason = F.when(F.isnotnull("_holiday"), "holiday").when(
        (weekend_flag == 1) & is_weekend(date_col), "weekend"
    )
    has_valid_inputs = weekend_flag.isin(*INCLUDE_WEEKEND_VALUES) & F.isnotnull(
        date_col
    )
    return df.join(
        broadcast_days(holiday_dates), F.col(date_col) == F.col("_holiday"), "left"
    ).select(
        *df.columns,
        F.when(has_valid_inputs, reason.isNotNull()).alias("is_holiday"),
        F.when(has_valid_inputs, reason).alias("reason"),
    )


def evaluate_holiday_requests(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Check whether each request's date is a day off, setting ``error`` if its weekend flag is invalid."""
    error = F.when(~is_valid_weekend_flag(), "invalid include_weekend")
    return holiday_flag(requests, "ref_date", holidays).select(
        "request_id", "ref_date", "include_weekend", "is_holiday", error.alias("error")
    )


def _date_to_day_number(date_col: Column) -> Column:
    """Convert a date to a day number. If ``include_weekend`` is 1, weekends share the next Monday's number."""
    calendar_days = F.datediff(date_col, F.expr(_REFERENCE_MONDAY))
    weekdays = floor_div(calendar_days, 7) * 5 + F.least(
        F.pmod(calendar_days, F.lit(7)), F.lit(5)
    )
    return (
        F.when(F.col("include_weekend") == 1, weekdays)
        .otherwise(calendar_days)
        .cast("int")
    )


def _day_number_to_date(day_number: Column) -> Column:
    days_with_weekends = floor_div(day_number, 5) * 7 + F.pmod(day_number, F.lit(5))
    calendar_days = F.when(F.col("include_weekend") == 1, days_with_weekends).otherwise(
        day_number
    )
    return F.date_add(F.expr(_REFERENCE_MONDAY), calendar_days.cast("int"))


def _compute_holiday_bounds(holidays: DataFrame) -> DataFrame:
    """Return the nearest working day numbers ``before`` and ``after`` each holiday's ``number``, per weekend flag."""
    holiday_numbers = (
        holidays.select(
            "holiday_date",
            F.explode(F.lit(list(INCLUDE_WEEKEND_VALUES))).alias("include_weekend"),
        )
        .filter(
            F.isnotnull("holiday_date")
            & ((F.col("include_weekend") == 0) | ~is_weekend("holiday_date"))
        )
        .select(
            "include_weekend",
            _date_to_day_number(F.col("holiday_date")).alias("number"),
        )
        .distinct()
    )
    # Gaps and islands: day number minus rank is constant across consecutive holidays, so it identifies the break.
    rank = F.row_number().over(Window.partitionBy("include_weekend").orderBy("number"))
    break_window = Window.partitionBy("include_weekend", "break_id")
    return holiday_numbers.withColumn("break_id", F.col("number") - rank).select(
        "include_weekend",
        "number",
        (F.min("number").over(break_window) - 1).alias("before"),
        (F.max("number").over(break_window) + 1).alias("after"),
    )


def find_adjacent_working_days(requests: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find the first working day on or after each request's date, and the last one before it."""
    holiday_bounds = broadcast_days(_compute_holiday_bounds(holidays))
    next_day_lookup = holiday_bounds.selectExpr("include_weekend", "number", "after")
    previous_day_lookup = holiday_bounds.selectExpr(
        "include_weekend", "number + 1 AS number", "before"
    )
    return (
        requests.withColumn(
            "number",
            F.when(is_valid_weekend_flag(), _date_to_day_number(F.col("ref_date"))),
        )
        .join(next_day_lookup, ["include_weekend", "number"], "left")
        .join(previous_day_lookup, ["include_weekend", "number"], "left")
        .select(
            "request_id",
            "ref_date",
            _day_number_to_date(F.coalesce("after", "number")).alias("next_date"),
            _day_number_to_date(F.coalesce("before", F.col("number") - 1)).alias(
                "previous_date"
            ),
        )
        .withColumn("days_deferred", F.datediff("next_date", "ref_date"))
    )


def find_runs_on_days_off(
    run_log: DataFrame, tasks: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find runs that started on a day off, according to their task's weekend flag."""
    runs = run_log.select(
        "log_id", "task_id", day_of("started_at").alias("run_date"), "status"
    )
    # Filter to holiday and weekend runs before joining with the task list.
    candidate_runs = holiday_flag(runs, "run_date", holidays, include_weekend=1).filter(
        "is_holiday"
    )
    weekend_flags = tasks.filter(is_valid_weekend_flag()).select(
        "task_id", "include_weekend"
    )
    return (
        skew_aware_join(candidate_runs, weekend_flags, "task_id", "inner")
        .filter("reason = 'holiday' OR include_weekend = 1")
        .select(*runs.columns, "reason")
    )


def find_missed_days(
    run_log: DataFrame, tasks: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find working days on which a daily task didn't run, from its first run to the ledger's last day."""
    daily_tasks = tasks.filter("cadence = 'daily'").select("task_id", "include_weekend")
    run_days = run_log.select(
        "task_id", day_of("started_at").alias("last_run_date")
    ).distinct()
    next_run_date = F.lead("last_run_date").over(
        Window.partitionBy("task_id").orderBy("last_run_date")
    )
    gaps = (
        run_days.join(daily_tasks, "task_id")
        .withColumn("next_run_date", next_run_date)
        .withColumn(
            "gap_end",
            F.coalesce(F.date_sub("next_run_date", 1), last_ledger_day(run_log)),
        )
        .filter("gap_end > last_run_date")
    )
    gap_days = gaps.withColumn(
        "missed_date",
        F.explode(F.sequence(F.lit(1), F.datediff("gap_end", "last_run_date"))),
    )
    gap_days = gap_days.withColumn(
        "missed_date", F.date_add("last_run_date", "missed_date")
    )
    return (
        holiday_flag(gap_days, "missed_date", holidays)
        .filter("is_holiday IS NOT TRUE")
        .select("task_id", "missed_date", "last_run_date")
    )


def task_freshness(
    run_log: DataFrame, tasks: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return each listed task's last success time and the number of runs and working days since."""
    succeeded = F.col("status").eqNullSafe(SUCCESS)
    last_runs = materialize(
        run_log.groupBy("task_id").agg(
            F.max(F.when(succeeded, F.col("started_at"))).alias("last_success_at"),
            F.max("started_at").alias("started_at"),
        )
    )
    last_successes = last_runs.drop("started_at")
    runs_since_success = (
        skew_aware_join(
            run_log.filter(~succeeded).select("task_id", "started_at"),
            last_successes,
            "task_id",
        )
        .filter("last_success_at IS NULL OR started_at > last_success_at")
        .groupBy("task_id")
        .agg(F.count("*").alias("runs_since"))
    )
    enriched_tasks = (
        tasks.join(last_successes, "task_id", "left")
        .join(runs_since_success, "task_id", "left")
        .withColumns(
            {
                "first_day": F.date_add(day_of("last_success_at"), 1),
                "today": last_ledger_day(last_runs),
                "holidays": sorted_dates(holidays, "holiday_date"),
            }
        )
    )

    def should_subtract_holiday(holiday: Column) -> Column:
        is_excluded_weekend = (F.col("include_weekend") == 1) & is_weekend(holiday)
        return (
            is_valid_weekend_flag()
            & holiday.between(F.col("first_day"), F.col("today"))
            & ~is_excluded_weekend
        )

    elapsed_days = _date_to_day_number(F.date_add("today", 1)) - _date_to_day_number(
        F.col("first_day")
    )
    return enriched_tasks.select(
        "task_id",
        "last_success_at",
        F.zeroifnull("runs_since").alias("runs_since"),
        (elapsed_days - F.size(F.filter("holidays", should_subtract_holiday))).alias(
            "stale_days"
        ),
    )
