"""Find the earliest time in a day at which all of a gate's rules were satisfied.

Many gates depend on the busiest tasks, so joining every upstream run to every gate would produce
O(gates * runs) rows. Instead, each gate's busiest upstream timeline is its pivot, used only for as-of
lookups. The other conditions can only become satisfied at midnight or when a run changes them from
unmet to met. The gate opens at the first time, at or after one of those points, when the pivot has an
allowed status and the other conditions still hold. Runs that change no status are filtered out first.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.times import day_of
from panelworks.operators.gates import (
    GATE_DAY_KEYS,
    is_status_allowed,
    gate_conditions,
    gate_status,
    filter_valid_gates,
    requested_days,
    filter_runs_to_request_range,
)
from panelworks.operators.joins import skew_aware_join
from panelworks.operators.latest import greatest_per_key
from panelworks.operators.ordered import (
    highest,
    min_aggregate,
    with_running_aggregates,
    total,
)
from panelworks.statuses import FAILED, NO_RUN, RULE_STATUSES, SUCCESS
from panelworks.workspace import materialize, save

# A timeline is one task's status history for one day. ``generation`` > 0 marks a merged pair of timelines.
_TIMELINE_KEYS = ("task_id", "generation", "ref_date")


def gate_open_times(
    requests: DataFrame, rules: DataFrame, run_log: DataFrame, busy_runs: int = 100
) -> DataFrame:
    """Return ``opened_at``, the earliest time all rules were satisfied, for each requested gate and day.

    A task is busy if it has more than ``busy_runs`` status changes in a day. This affects only performance.
    """
    gate_days = filter_valid_gates(requested_days(requests), rules)
    requested_conditions = skew_aware_join(
        gate_days, gate_conditions(rules), "gate_id", "inner"
    )
    conditions = materialize(requested_conditions.withColumn("generation", F.lit(0)))
    events = materialize(
        _get_status_events(filter_runs_to_request_range(run_log, requests), conditions)
    )
    pivots, other_conditions, events = _choose_pivots(conditions, events, busy_runs)

    unmet_deltas = materialize(_compute_unmet_deltas(other_conditions, events))
    newly_met = unmet_deltas.filter(
        (F.col("change") < 0) & (F.col("instant") > _midnight())
    )
    lookups = pivots.withColumn("instant", _midnight()).unionByName(
        skew_aware_join(
            newly_met.select(*GATE_DAY_KEYS, "instant").distinct(),
            pivots,
            GATE_DAY_KEYS,
            "inner",
        )
    )
    open_times = _find_first_open_times(
        unmet_deltas, _find_next_pivot_times(events, lookups)
    )

    # A gate without rules has no pivot and is open from midnight.
    opened_at = F.when(F.isnull("task_id"), _midnight()).otherwise(F.col("opened_at"))
    return (
        gate_days.join(pivots, list(GATE_DAY_KEYS), "left")
        .join(open_times, list(GATE_DAY_KEYS), "left")
        .select(*GATE_DAY_KEYS, opened_at.alias("opened_at"))
    )


def _midnight() -> Column:
    return F.col("ref_date").cast("timestamp_ntz")


def _get_status_events(run_log: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return the status transitions of tasks referenced by ``conditions``, one per task and ``instant``."""
    runs = run_log.select(
        "task_id",
        day_of("started_at").alias("ref_date"),
        F.col("started_at").alias("instant"),
        "log_id",
        gate_status("status").alias("status"),
    )
    task_day_keys = ["task_id", "ref_date"]
    upstream_runs = skew_aware_join(
        runs, conditions.select(task_day_keys).distinct(), task_day_keys, "left_semi"
    )
    events = greatest_per_key(upstream_runs, [*task_day_keys, "instant"], ["log_id"])
    return _filter_status_transitions(
        events.drop("log_id").withColumn("generation", F.lit(0))
    )


def _filter_status_transitions(events: DataFrame) -> DataFrame:
    """Keep the events whose ``status`` differs from the ``previous_status`` in their timeline."""
    with_previous = with_running_aggregates(
        events,
        _TIMELINE_KEYS,
        ["instant"],
        before={"previous": highest(F.struct("instant", "status"))},
    )
    with_previous_status = with_previous.select(
        *events.columns, gate_status("previous.status").alias("previous_status")
    )
    return with_previous_status.filter("status != previous_status")


def _choose_pivots(
    conditions: DataFrame, events: DataFrame, busy_runs: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the pivot conditions, the remaining conditions and the status events they refer to.

    When several gates have identical conditions on the same two busy timelines, the pair is evaluated
    once and merged into a new timeline. This repeats until no gates share their two busiest timelines.
    """
    busiest_first = Window.partitionBy(*GATE_DAY_KEYS).orderBy(
        F.desc("count"), *_TIMELINE_KEYS
    )
    is_busy = F.col("count") > busy_runs
    condition_key = ["gate_id", *_TIMELINE_KEYS]
    for generation in count(1):
        with_counts = skew_aware_join(
            conditions, events.groupBy(*_TIMELINE_KEYS).count(), _TIMELINE_KEYS
        )
        ranked = with_counts.withColumn(
            "rank", F.row_number().over(busiest_first)
        ).filter("rank <= 2")
        top_two = save(ranked, busy_pairs=F.count_if(is_busy & (F.col("rank") == 2)))
        if not top_two.metrics["busy_pairs"]:
            break
        pair = F.sort_array(
            F.collect_list(F.struct("task_id", "generation", "allowed_status"))
        )
        pairs = (
            top_two.frame.filter(is_busy)
            .groupBy(*GATE_DAY_KEYS)
            .agg(pair.alias("pair"))
            .filter("size(pair) = 2")
        )
        # Identify the merged timeline by the lowest ID among the gates that share the pair.
        shared_pairs = save(
            pairs.groupBy("ref_date", "pair")
            .agg(F.min("gate_id").alias("pair_id"))
            .filter(F.count("*") > 1)
        )
        if not shared_pairs.rows:
            break
        matched_gates = skew_aware_join(
            pairs, shared_pairs.frame, ["ref_date", "pair"], "inner"
        )
        id_columns = [
            F.col("pair_id").alias("task_id"),
            F.lit(generation).alias("generation"),
        ]
        met_at_midnight = F.forall(
            "pair.allowed_status", lambda allowed: F.array_contains(allowed, NO_RUN)
        )
        allowed_status = F.when(met_at_midnight, F.lit([NO_RUN, SUCCESS])).otherwise(
            F.lit([SUCCESS])
        )
        merged_conditions = matched_gates.select(
            *GATE_DAY_KEYS, *id_columns, allowed_status.alias("allowed_status")
        )
        unpaired = conditions.join(
            matched_gates.select(*GATE_DAY_KEYS, F.inline("pair")),
            condition_key,
            "left_anti",
        )
        conditions = materialize(unpaired.unionByName(merged_conditions))
        merged_events = _merge_pair_events(shared_pairs.frame, events).select(
            *id_columns, "ref_date", "instant", "status"
        )
        events = events.unionByName(
            materialize(_filter_status_transitions(merged_events))
        )
    pivots = top_two.frame.filter("rank = 1").drop("count", "rank")
    return pivots, conditions.join(pivots, condition_key, "left_anti"), events


def _merge_pair_events(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Merge each pair's timelines, setting ``status`` to success when both conditions hold and failed otherwise."""
    pair_events = skew_aware_join(
        pairs.select("*", F.inline("pair")), events, _TIMELINE_KEYS, "inner"
    )
    sides = {"first_met": F.col("pair")[0], "second_met": F.col("pair")[1]}
    condition = F.struct("task_id", "generation", "allowed_status")
    condition_state = F.struct("instant", is_status_allowed("status").alias("met"))
    state_updates = pair_events.groupBy("pair_id", "ref_date", "pair", "instant").agg(
        *(
            F.max(F.when(condition == side, condition_state)).alias(name)
            for name, side in sides.items()
        )
    )
    previous_states = {f"earlier_{name}": highest(name) for name in sides}
    first_met, second_met = (
        F.coalesce(
            F.coalesce(name, f"earlier_{name}")["met"],
            F.array_contains(side["allowed_status"], NO_RUN),
        )
        for name, side in sides.items()
    )
    timeline = with_running_aggregates(
        state_updates, ["pair_id", "ref_date"], ["instant"], before=previous_states
    )
    return timeline.withColumn(
        "status", F.when(first_met & second_met, SUCCESS).otherwise(FAILED)
    )


def _find_next_pivot_times(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return ``acceptable_at``, the first time at or after each lookup's ``instant`` that its pivot is met, if any."""
    next_status_columns = {
        f"next_{position}": code for position, code in enumerate(RULE_STATUSES)
    }
    # Events have a null gate_id and nulls sort first, so a lookup includes the event at its own timestamp.
    timeline = with_running_aggregates(
        events.unionByName(lookups, allowMissingColumns=True),
        _TIMELINE_KEYS,
        order=["instant", "gate_id"],
        before={
            "previous": highest(
                F.when(F.isnull("gate_id"), F.struct("instant", "status"))
            )
        },
        after={
            name: min_aggregate(F.when(F.col("status") == code, F.col("instant")))
            for name, code in next_status_columns.items()
        },
    )
    next_allowed_at = F.least(
        *(
            F.when(is_status_allowed(F.lit(code)), F.col(name))
            for name, code in next_status_columns.items()
        )
    )
    acceptable_at = F.when(
        is_status_allowed("previous.status"), F.col("instant")
    ).otherwise(next_allowed_at)
    return timeline.select(
        *GATE_DAY_KEYS, acceptable_at.alias("acceptable_at")
    ).dropna()


def _compute_unmet_deltas(conditions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each ``change`` in the count of unmet ``conditions`` per gate and day, starting from zero."""

    def unmet_flag(status: Column | str) -> Column:
        return (~is_status_allowed(status)).cast("int")

    initial_deltas = conditions.select(
        *GATE_DAY_KEYS,
        _midnight().alias("instant"),
        unmet_flag(F.lit(NO_RUN)).alias("change"),
    )
    event_deltas = skew_aware_join(conditions, events, _TIMELINE_KEYS, "inner").select(
        *GATE_DAY_KEYS,
        "instant",
        (unmet_flag("status") - unmet_flag("previous_status")).alias("change"),
    )
    return initial_deltas.union(event_deltas).filter("change != 0")


def _find_first_open_times(
    unmet_deltas: DataFrame, pivot_times: DataFrame
) -> DataFrame:
    """Return the earliest of ``pivot_times`` at which all other conditions are met, per gate and day."""
    candidates = pivot_times.selectExpr(
        *GATE_DAY_KEYS, "acceptable_at AS instant", "0 AS change", "true AS candidate"
    )
    timeline = (
        candidates.unionByName(unmet_deltas, allowMissingColumns=True)
        .groupBy(*GATE_DAY_KEYS, "instant")
        .agg(F.sum("change").alias("change"), F.bool_or("candidate").alias("candidate"))
    )
    return (
        with_running_aggregates(
            timeline,
            GATE_DAY_KEYS,
            ["instant"],
            before={"unmet_before": total("change")},
        )
        .filter("candidate AND unmet_before + change = 0")
        .groupBy(*GATE_DAY_KEYS)
        .agg(F.min("instant").alias("opened_at"))
    )
