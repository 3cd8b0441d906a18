"""Raise and clear alerts from a stream of metric samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from flightspark.functions.numbers import is_finite
from flightspark.functions.times import add_duration, utc_date
from flightspark.jobs.alerting import ALERT_HISTORY
from flightspark.monitoring.alerts import (
    RULES,
    AlertRule,
    compute_alert_states,
    compute_rule_values,
    max_sample_lookback,
    required_state_history,
    matches_any_rule,
    with_previous_state,
)
from flightspark.monitoring.series import label, get_site_time_ranges, build_step_grid
from flightspark.operators.joins import lookup_join
from flightspark.operators.rows import union_by_name
from flightspark.sources.folders import StagingArea
from flightspark.sources.store import Store, Transaction, collect_days
from flightspark.streaming.batches import start_transactional_stream
from flightspark.tables import DOUBLE, TIMESTAMP, METRIC_SAMPLES, STRING, Table, record

WATCHED_SAMPLES = Table("watched_samples", METRIC_SAMPLES.schema, dated_by="ts")
SITES = Table("alert_sites", record(site=STRING, first_ts=TIMESTAMP, last_ts=TIMESTAMP))
NOTIFICATIONS = Table(
    "alert_notifications",
    record(
        site=STRING,
        rule_name=STRING,
        step_ts=TIMESTAMP,
        previous_state=STRING,
        state=STRING,
        value=DOUBLE,
    ),
    dated_by="step_ts",
)


def start_alerts(
    store: Store,
    samples_df: DataFrame,
    rules: Sequence[AlertRule] = RULES,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update `ALERT_HISTORY`, and its state transitions in `NOTIFICATIONS`, from a stream of samples.

    Each batch re-evaluates a site from its earliest new sample onwards, resuming from the states stored
    just before that. A late-arriving sample therefore corrects the steps it belongs to and all later steps.
    """
    # Every sample extends its site's time range, but the full record is kept only if it matches a rule.
    sample = when(matches_any_rule(rules), struct(*METRIC_SAMPLES.columns))
    projected_df = samples_df.filter(is_finite(col("value"))).select(
        label("site").alias("site"), "ts", sample.alias("sample")
    )
    return start_transactional_stream(
        projected_df, store, "alerts", partial(_apply_batch, rules), every
    )


def _apply_batch(
    rules: Sequence[AlertRule],
    change: Transaction,
    batch: DataFrame,
    scratch: StagingArea,
) -> None:
    change.append(WATCHED_SAMPLES, batch.dropna(subset="sample").select("sample.*"))
    sites_df = scratch.stage(_update_site_ranges(change.read(SITES), batch))
    change.replace(SITES, sites_df)
    lookback_start = add_duration(
        "redo_from", -max(max_sample_lookback(rules), required_state_history(rules))
    )
    if (first_day := sites_df.agg(F.min(utc_date(lookback_start))).first()[0]) is None:
        return

    def with_redo_from(df: DataFrame) -> DataFrame:
        return lookup_join(df, sites_df.select("site", "redo_from"), ["site"])

    in_recompute_range = coalesce(col("step_ts") >= col("redo_from"), lit(False))
    samples_df = with_redo_from(
        change.read(WATCHED_SAMPLES, since=first_day).withColumn("site", label("site"))
    )
    grid_df = build_step_grid(
        sites_df.dropna().select("site", col("redo_from").alias("first_ts"), "last_ts")
    )
    rule_values_df = compute_rule_values(
        samples_df.filter(col("ts") >= lookback_start), grid_df, rules
    )
    history_df = with_redo_from(change.read(ALERT_HISTORY, since=first_day))
    prior_states_df = history_df.filter(
        ~in_recompute_range & (col("step_ts") >= lookback_start)
    )
    states_df = with_previous_state(
        compute_alert_states(union_by_name(prior_states_df, rule_values_df), rules)
    )
    recomputed_df = scratch.stage(with_redo_from(states_df).filter(in_recompute_range))

    days = collect_days(ALERT_HISTORY, recomputed_df)
    transitions_df = recomputed_df.filter(col("state") != col("previous_state"))
    for table, updates_df in (
        (ALERT_HISTORY, recomputed_df),
        (NOTIFICATIONS, transitions_df),
    ):
        unchanged_df = with_redo_from(change.read(table, days)).filter(
            ~in_recompute_range
        )
        change.replace_days(table, days, union_by_name(unchanged_df, updates_df))


def _update_site_ranges(sites_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into each site's time range, and add `redo_from`: the timestamp from which to recompute steps."""
    batch_ranges_df = get_site_time_ranges(batch).withColumn(
        "first_new", col("first_ts")
    )
    first_new_ts = F.min("first_new")
    return (
        union_by_name(
            sites_df.withColumn("evaluated_to", col("last_ts")), batch_ranges_df
        )
        .groupBy("site")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            when(
                first_new_ts.isNotNull(), least(first_new_ts, F.min("evaluated_to"))
            ).alias("redo_from"),
        )
    )
