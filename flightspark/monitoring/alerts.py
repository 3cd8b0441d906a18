"""Threshold alerts, evaluated for every site at every step.

A rule is `normal` while its threshold is not breached and `no_data` when it has no value. A breach makes it
`pending`, then `firing` once the breach has lasted for the `hold` duration. After the breach clears, the rule
is `recovering` for the `keep_firing` duration, during which a new breach fires immediately.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from flightspark.functions.times import MINUTE, to_micros
from flightspark.monitoring.rates import compute_increases
from flightspark.monitoring.series import (
    LOOKBACK,
    STEP,
    label,
    get_latest_values,
    select_series,
    get_site_time_ranges,
    build_step_grid,
)
from flightspark.operators.rows import union_by_name

COMPARISONS = {"below": operator.lt, "above": operator.gt, "equal": operator.eq}


@dataclass(frozen=True)
class AlertRule:
    """A rule that compares `metric`, filtered by `labels`, against `threshold` using `comparison`.

    A site's series are aggregated with min for `below`, max for `above` and sum for `equal`. With a
    `rate_window`, their rates are summed instead. `absent_value` is the default when there is no data.
    """

    name: str
    metric: str
    comparison: str
    threshold: float
    labels: Mapping[str, str] = field(default_factory=dict)
    rate_window: timedelta | None = None
    absent_value: float | None = None
    hold: timedelta = 5 * MINUTE
    keep_firing: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"{self.name}: comparison must be one of {sorted(COMPARISONS)}"
            )

    def watches(self) -> Column:
        """Return a predicate for raw samples that match this rule's metric and labels."""
        conditions = (label(name) == value for name, value in self.labels.items())
        return reduce(operator.and_, conditions, col("metric") == self.metric)

    def value_over(self, is_match: Column) -> Column:
        """Return the aggregate expression for the rule's value over the series where `is_match` is true."""
        agg_func = (
            F.sum
            if self.rate_window
            else {"below": F.min, "above": F.max, "equal": F.sum}[self.comparison]
        )
        return coalesce(
            agg_func(when(is_match, col("value"))),
            lit(self.absent_value).cast("double"),
        )


_PRODUCTION_LABELS = {"status": "production"}

# Default alerts for the scheduler, ingestion and the model. The last rule exists to test alert delivery.
RULES = (
    AlertRule(
        "heartbeat_lost",
        "airflow_scheduler_heartbeat",
        "below",
        1,
        absent_value=0,
        keep_firing=MINUTE,
    ),
    AlertRule(
        "pool_starving",
        "airflow_pool_starving_tasks_selenium_pool",
        "above",
        20,
        keep_firing=MINUTE,
    ),
    AlertRule(
        "ingest_stalled",
        "etl_loaded_rows_run",
        "equal",
        0,
        rate_window=10 * MINUTE,
        keep_firing=MINUTE,
    ),
    AlertRule("r2_low", "ml_model_r2_score", "below", 0.8, _PRODUCTION_LABELS),
    AlertRule("mae_high", "ml_model_mae", "above", 15, _PRODUCTION_LABELS),
    AlertRule("r2_imperfect", "ml_model_r2_score", "below", 1, _PRODUCTION_LABELS),
)


def rules_from_json(text: str) -> list[AlertRule]:
    """Parse rules from a JSON array of objects with `AlertRule` fields. Durations are in seconds."""
    duration_fields = ("rate_window", "hold", "keep_firing")
    return [
        AlertRule(
            **{
                name: timedelta(seconds=value) if name in duration_fields else value
                for name, value in rule.items()
            }
        )
        for rule in json.loads(text)
    ]


def matches_any_rule(rules: Sequence[AlertRule]) -> Column:
    """Return a predicate for raw samples that match any of `rules`."""
    return reduce(operator.or_, (rule.watches() for rule in rules))


def max_sample_lookback(rules: Sequence[AlertRule]) -> timedelta:
    """Return the maximum age at which a sample can still affect a rule's value."""
    return max(rule.rate_window or LOOKBACK for rule in rules)


def required_state_history(
    rules: Sequence[AlertRule], step: timedelta = STEP
) -> timedelta:
    """Return how much state history `compute_alert_states` needs to resume evaluation."""
    return step * max(
        _duration_to_steps(rule.hold, step)
        + _duration_to_steps(rule.keep_firing, step)
        + 1
        for rule in rules
    )


def evaluate_alerts(
    samples: DataFrame, rules: Sequence[AlertRule] = RULES, step: timedelta = STEP
) -> DataFrame:
    """Compute the value and state of every rule at every step between each site's first and last sample."""
    grid = build_step_grid(get_site_time_ranges(select_series(samples)), step)
    return compute_alert_states(
        compute_rule_values(samples, grid, rules, step), rules, step
    )


def compute_rule_values(
    samples: DataFrame,
    grid: DataFrame,
    rules: Sequence[AlertRule],
    step: timedelta = STEP,
) -> DataFrame:
    """Compute each rule's `value` per `site` and `step_ts` in `grid`. Rules with the same window share a scan."""
    dfs = [grid.withColumn("on_grid", lit(True))]
    for window in dict.fromkeys(rule.rate_window for rule in rules):
        match_flags = {
            f"feeds_{i}": rule.watches()
            for i, rule in enumerate(rules)
            if rule.rate_window == window
        }
        series_df = select_series(
            samples, reduce(operator.or_, match_flags.values()), **match_flags
        )
        if window:
            dfs.append(
                compute_increases(series_df, window, step).withColumnRenamed(
                    "rate", "value"
                )
            )
        else:
            dfs.append(get_latest_values(series_df, step))

    rule_structs = (
        struct(
            lit(rule.name).alias("rule_name"),
            rule.value_over(col(f"feeds_{i}")).alias("value"),
        )
        for i, rule in enumerate(rules)
    )
    grid_values = when(F.max("on_grid"), array(*rule_structs)).alias("values")
    return (
        union_by_name(*dfs)
        .groupBy("site", "step_ts")
        .agg(grid_values)
        .select("site", "step_ts", inline("values"))
    )


def compute_alert_states(
    values: DataFrame, rules: Sequence[AlertRule], step: timedelta = STEP
) -> DataFrame:
    """Add `state` to rule values, which must have no gaps. Rows that already have a state are history to resume from.

    States are derived with window functions rather than iteratively: a rule is active from the step where its
    breach outlasts `hold` until a step with no data or more than `keep_firing` after the last breach. Each window
    partition has one row per step for a single rule and site, regardless of the number of samples.
    """
    running_window = (
        Window.partitionBy("site", "rule_name")
        .orderBy("step_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    value = col("value")
    step_micros = unix_micros("step_ts")
    existing_state = col("state")
    before_first_step = F.min(step_micros).over(running_window) - to_micros(step)

    def case_by_rule(get_value) -> Column:
        return coalesce(
            *(when(col("rule_name") == rule.name, get_value(rule)) for rule in rules)
        )

    def last_step_when(condition: Column) -> Column:
        return coalesce(
            F.max(when(condition, step_micros)).over(running_window), before_first_step
        )

    hold_micros = case_by_rule(
        lambda rule: to_micros(step) * _duration_to_steps(rule.hold, step)
    )
    keep_firing_micros = case_by_rule(
        lambda rule: to_micros(step) * _duration_to_steps(rule.keep_firing, step)
    )
    is_breached = coalesce(
        case_by_rule(lambda rule: COMPARISONS[rule.comparison](value, rule.threshold)),
        lit(False),
    )
    breached = col("breached")
    flagged_df = (
        (
            values
            if "state" in values.columns
            else values.withColumn("state", lit(None).cast("string"))
        )
        .withColumn("breached", is_breached)
        .withColumns(
            {
                "starts": (step_micros - last_step_when(~breached) > hold_micros)
                | (existing_state == "firing"),
                "stops": (step_micros - last_step_when(breached) > keep_firing_micros)
                | value.isNull(),
            }
        )
    )
    is_active = last_step_when(col("starts")) > last_step_when(col("stops"))
    state = (
        when(value.isNull(), "no_data")
        .when(is_active, when(breached, "firing").otherwise("recovering"))
        .otherwise(when(breached, "pending").otherwise("normal"))
    )
    return flagged_df.select(
        "site",
        "rule_name",
        "step_ts",
        "value",
        coalesce(existing_state, state).alias("state"),
    )


def with_previous_state(states: DataFrame) -> DataFrame:
    """Add each step's `previous_state`, defaulting to `normal` for a rule's first step."""
    rule_window = Window.partitionBy("site", "rule_name").orderBy("step_ts")
    return states.withColumn(
        "previous_state", lag("state", default="normal").over(rule_window)
    )


def _duration_to_steps(duration: timedelta, step: timedelta) -> int:
    return math.ceil(duration / step)
