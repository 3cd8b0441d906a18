"""Champion/challenger promotion: a run replaces the champion only if it has a higher R2 and meets the latency limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from flightspark.functions.numbers import nan_to_null
from flightspark.functions.times import HOUR, period_start_micros
from flightspark.operators.ordering import with_preceding_aggregates
from flightspark.operators.rows import union_by_name
from flightspark.sources.folders import checkpoint

# The R2 to exceed when there is no champion yet, and the per-row scoring latency every challenger must stay under.
NO_CHAMPION_R2 = -1.0
MAX_LATENCY_MS = 200.0


def should_promote(
    r2: float | None, latency_ms: float | None, champion_r2: float
) -> bool:
    """Return whether a challenger should be promoted. A missing or NaN metric always prevents promotion."""
    return (
        r2 is not None
        and latency_ms is not None
        and r2 > champion_r2
        and latency_ms < MAX_LATENCY_MS
    )


def replay_promotions(runs_df: DataFrame) -> DataFrame:
    """Return the `should_promote` decision for every run of every model, with its prior champion and assigned version.

    The champion is always the highest-R2 run so far that meets the latency limit, with ties going to the earliest.
    This is a running maximum, so the runs do not need to be processed sequentially.
    """
    partition_cols = ["model_name"]
    order_cols = ["run_ts", "run_id"]
    time_bucket = period_start_micros("run_ts", 6 * HOUR)
    is_eligible = (nan_to_null(col("r2")) > NO_CHAMPION_R2) & (
        col("latency_ms") < MAX_LATENCY_MS
    )
    tiebreaker = struct(
        bitwise_not(unix_micros("run_ts")).alias("ts"),
        bitwise_not("run_id").alias("id"),
    )
    challenger = col("contender")
    challengers_df = runs_df.select(
        "run_id",
        *partition_cols,
        "run_ts",
        "r2",
        when(is_eligible, struct("r2", tiebreaker.alias("age"), "run_id", "mae")).alias(
            "contender"
        ),
    )

    champion_r2 = coalesce("champion.r2", lit(NO_CHAMPION_R2))
    with_champion_df = with_preceding_aggregates(
        challengers_df,
        partition_cols,
        order_cols,
        time_bucket,
        maxima={"champion": challenger},
    )
    decisions_df = checkpoint(
        with_champion_df.withColumn(
            "promoted", challenger.isNotNull() & (col("r2") > champion_r2)
        )
    )
    # Only runs that improve on the best R2 so far are promoted, so these window partitions stay small.
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    version_cols = {
        "version": row_number().over(window),
        "is_production": lead("run_id").over(window).isNull(),
    }
    return union_by_name(
        decisions_df.filter("promoted").withColumns(version_cols),
        decisions_df.filter(~col("promoted")),
    ).select(
        "run_id",
        *partition_cols,
        "run_ts",
        "r2",
        col("champion.run_id").alias("champion_run_id"),
        champion_r2.alias("champion_r2"),
        when(col("champion").isNull(), 0.0)
        .otherwise(col("champion.mae"))
        .alias("champion_mae"),
        "promoted",
        "version",
        coalesce("is_production", lit(False)).alias("is_production"),
    )
