"""Sample the gauges of this library's own jobs and evaluate alert rules on them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from flightspark.functions.times import from_micros, to_timestamp_column
from flightspark.jobs.alerting import ALERT_HISTORY
from flightspark.jobs.ingest import DETAILED_RUN_LOG
from flightspark.jobs.reporting import OWN_SAMPLES
from flightspark.model.registry import MODEL_NAME
from flightspark.monitoring import gauges
from flightspark.monitoring.alerts import (
    RULES,
    compute_alert_states,
    compute_rule_values,
    matches_any_rule,
)
from flightspark.monitoring.series import get_site_time_ranges, build_step_grid
from flightspark.operators.rows import union_by_name
from flightspark.sources.folders import StagingArea
from flightspark.sources.store import Store

# No other job writes to these two tables, so each run can safely overwrite them.
SAMPLED_GAUGES = replace(OWN_SAMPLES, name="sampled_gauges")
JOB_ALERT_HISTORY = replace(ALERT_HISTORY, name="own_alert_history")
JOB_ALERT_RULES = [
    rule
    for rule in RULES
    if rule.metric in (gauges.LOADED_ROWS, *gauges.MODEL_SCORES.values())
]


def monitor_jobs(
    store: Store, training_runs: DataFrame, model_name: str = MODEL_NAME
) -> None:
    """Sample the gauges for the store's polls and a model's `training_runs`, and evaluate `JOB_ALERT_RULES` on them.

    Samples overwrite `SAMPLED_GAUGES` and alert states overwrite `JOB_ALERT_HISTORY`. Both cover the period from the
    first poll or training run to the last.
    """
    with StagingArea(store.spark) as staging, store.transaction() as txn:
        training_gauges = gauges.model_gauges(
            training_runs.filter(col("model_name") == model_name)
        )
        gauge_updates = staging.stage(
            union_by_name(
                gauges.ingest_gauges(txn.read(DETAILED_RUN_LOG)), training_gauges
            )
        )
        end_time = from_micros(
            gauge_updates.agg(unix_micros(F.max("ts"))).first()[0] or 0
        )
        txn.replace(
            SAMPLED_GAUGES,
            gauges.sample_gauges(
                gauge_updates.filter(matches_any_rule(JOB_ALERT_RULES)),
                to_timestamp_column(end_time),
            ),
        )
        grid = build_step_grid(
            get_site_time_ranges(gauge_updates.withColumn("site", lit("")))
        )
        rule_values = compute_rule_values(
            txn.read(SAMPLED_GAUGES), grid, JOB_ALERT_RULES
        )
        txn.replace(
            JOB_ALERT_HISTORY, compute_alert_states(rule_values, JOB_ALERT_RULES)
        )
