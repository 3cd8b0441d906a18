"""Reports on delays, tracks and the state of the tracking tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    median,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from flightspark.functions.numbers import nan_to_null
from flightspark.functions.times import (
    DAY,
    MINUTE,
    elapsed,
    period_start_micros,
    add_duration,
    utc_date,
)
from flightspark.operators.joins import lookup_join
from flightspark.operators.ordering import with_preceding_aggregates
from flightspark.operators.rows import first_per_key, last_per_key, union_by_name
from flightspark.operators.schedule import classify_legs, filter_plausible_arrivals
from flightspark.sources.folders import checkpoint
from flightspark.tables import AIRCRAFT_KEY

# All in minutes.
ON_TIME_THRESHOLD_MINUTES = 15
MAX_TURNAROUND_MINUTES = 90
MAX_MIDNIGHT_GAP_MINUTES = 90

# 2**14 buckets give a distinct count a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def route_punctuality(routes: DataFrame, legs: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate arrival delays by airline and city pair.

    The median is exact. Its aggregation buffer holds a count per distinct delay, and plausible delays are
    whole seconds within a six-hour range, so the buffer stays small for any number of flights.
    """
    delay = col("arrival_difference")
    return (
        _arrivals_with_route(routes, legs, as_of)
        .groupBy("airline_name", "origin_code", "destination_code")
        .agg(
            count("*").alias("flights"),
            count_distinct("callsign").alias("callsigns"),
            avg(delay).alias("mean_delay"),
            median(delay).alias("median_delay"),
            F.max(delay).alias("max_delay"),
            _fraction_matching(delay <= ON_TIME_THRESHOLD_MINUTES).alias(
                "on_time_share"
            ),
        )
    )


def delay_quantiles(routes: DataFrame, legs: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate median and tail arrival delays per airline, with a rank error of at most 0.1 percent."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    estimates = percentile_approx(
        "arrival_difference", list(quantiles.values()), accuracy=2000
    )
    return (
        _arrivals_with_route(routes, legs, as_of)
        .groupBy("airline_name")
        .agg(
            count("*").alias("flights"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def airport_delay_board(
    routes: DataFrame,
    legs: DataFrame,
    airports: DataFrame,
    countries: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Aggregate arrivals and delays by destination airport and day, with the airport's name and country if known."""
    daily_arrivals = (
        _arrivals_with_route(routes, legs, as_of)
        .dropna(subset="destination_code")
        .groupBy(
            col("destination_code").alias("airport_code"),
            utc_date("arrival_actual_ts").alias("arrival_date"),
        )
        .agg(
            count("*").alias("arrivals"),
            count_if(col("arrival_difference") > ON_TIME_THRESHOLD_MINUTES).alias(
                "late_arrivals"
            ),
            avg("arrival_difference").alias("mean_delay"),
        )
    )
    deduplicated_countries = countries.groupBy("country_code").agg(
        F.min("country_name").alias("country_name")
    )
    return daily_arrivals.join(
        airports.join(deduplicated_countries, "country_code", "left"),
        "airport_code",
        "left",
    ).select(
        "airport_code",
        "arrival_date",
        "airport_name",
        "country_name",
        "arrivals",
        "late_arrivals",
        "mean_delay",
    )


def delay_by_weather(
    positions: DataFrame, legs: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate arrival delays by the last weather condition reported for each flight."""
    weather_reports = positions.dropna(subset="global_condition").select(
        "unique_key", "observed_at", "indice", "global_condition", "wind_speed"
    )
    return (
        last_per_key(weather_reports, ["unique_key"], ["observed_at", "indice"])
        .join(filter_plausible_arrivals(legs, as_of), "unique_key")
        .groupBy("global_condition")
        .agg(
            count("*").alias("flights"),
            avg("arrival_difference").alias("mean_arrival_delay"),
            _fraction_matching(
                col("arrival_difference") > ON_TIME_THRESHOLD_MINUTES
            ).alias("late_share"),
            avg(nan_to_null(col("wind_speed"))).alias("mean_wind_speed"),
        )
    )


def knock_on_delay_chains(legs: DataFrame, as_of: datetime) -> DataFrame:
    """For each landed leg, find the root leg where its aircraft's delay began and its depth in the chain.

    A leg inherits a delay if the previous leg arrived late and this one departed late after a short
    turnaround. Chains are runs of consecutive legs, so two passes resolve them at any depth.
    """
    order_by = ["departure_actual_ts", "unique_key"]
    day_bucket = period_start_micros("departure_actual_ts", DAY)
    completed_legs = checkpoint(
        filter_plausible_arrivals(legs, as_of)
        .dropna(subset="departure_actual_ts")
        .select(
            "icao24",
            *order_by,
            "arrival_actual_ts",
            "departure_difference",
            "arrival_difference",
        )
    )
    leg = struct(*order_by, "arrival_actual_ts", "arrival_difference")
    legs_with_previous = with_preceding_aggregates(
        completed_legs,
        ["icao24"],
        order_by,
        day_bucket,
        maxima={"previous": leg},
        sums={"leg_no": lit(1)},
    )
    inherits_delay = (
        (col("previous.arrival_difference") > ON_TIME_THRESHOLD_MINUTES)
        & (col("departure_difference") > ON_TIME_THRESHOLD_MINUTES)
        & elapsed("previous.arrival_actual_ts", "departure_actual_ts").between(
            0, MAX_TURNAROUND_MINUTES
        )
    )
    own_root = when(inherits_delay, None).otherwise(
        struct("leg_no", "unique_key", "arrival_difference")
    )
    legs_with_root = with_preceding_aggregates(
        legs_with_previous.withColumn("own_root", own_root),
        ["icao24"],
        order_by,
        day_bucket,
        maxima={"last_root": col("own_root")},
    )
    root = coalesce("own_root", "last_root")
    return legs_with_root.select(
        "unique_key",
        "icao24",
        root["unique_key"].alias("root_key"),
        (col("leg_no") - root["leg_no"]).cast("int").alias("depth"),
        root["arrival_difference"].alias("root_delay"),
    )


def leg_tracks(positions: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each leg's points in chronological order and the longest time gap between them.

    Points are first deduplicated by leg and timestamp, so a track has at most one point per poll.
    """
    valid_positions = positions.filter(
        col("longitude").isNotNull() & col("latitude").isNotNull()
    )
    points = first_per_key(
        valid_positions.select(
            "unique_key", "observed_at", "indice", "longitude", "latitude"
        ),
        ["unique_key", "observed_at"],
        ["indice"],
    )
    tracks = points.groupBy("unique_key").agg(
        count("*").alias("points"),
        sort_array(collect_list(struct("observed_at", "longitude", "latitude"))).alias(
            "track"
        ),
    )
    timestamps = col("track.observed_at")
    gaps = zip_with(
        timestamps,
        F.slice(timestamps, 2, size(timestamps)),
        lambda ts, next_ts: elapsed(ts, next_ts),
    )
    track_summaries = tracks.select(
        "unique_key",
        "points",
        array_min(timestamps).alias("first_seen"),
        array_max(timestamps).alias("last_seen"),
        array_max(gaps).alias("max_gap_minutes"),
        col("track.longitude").alias("longitudes"),
        col("track.latitude").alias("latitudes"),
    )
    filled_coordinates = {
        name: coalesce(name, array()) for name in ("longitudes", "latitudes")
    }
    return (
        legs.select("unique_key")
        .join(track_summaries, "unique_key", "left")
        .fillna({"points": 0})
        .withColumns(filled_coordinates)
    )


def midnight_split_legs(positions: DataFrame, legs: DataFrame) -> DataFrame:
    """Find pairs of legs that represent one flight, stored under two dates because it was tracked across midnight."""
    position_stats = positions.groupBy("unique_key").agg(
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        count("*").alias("positions"),
    )
    flight_keys = [*AIRCRAFT_KEY, "departure_scheduled"]
    tracked_legs = checkpoint(
        legs.select("unique_key", *flight_keys, "flight_date", "status").join(
            position_stats, "unique_key"
        )
    )
    leg = struct("unique_key", "status", "first_seen", "last_seen", "positions")
    # Bucketed range join: legs match only if one ends and the other starts in the same or adjacent time buckets.
    bucket_size = MAX_MIDNIGHT_GAP_MINUTES * MINUTE
    end_buckets = explode(
        array(
            period_start_micros("last_seen", bucket_size),
            period_start_micros(add_duration("last_seen", bucket_size), bucket_size),
        )
    )
    next_day = date_add("flight_date", 1).alias("flight_date")
    first_legs = tracked_legs.select(
        *flight_keys, next_day, end_buckets.alias("slot"), leg.alias("first")
    )
    second_legs = tracked_legs.select(
        *flight_keys,
        "flight_date",
        period_start_micros("first_seen", bucket_size).alias("slot"),
        leg.alias("second"),
    )
    return (
        first_legs.join(second_legs, [*flight_keys, "flight_date", "slot"])
        .select(
            col("first.unique_key").alias("first_key"),
            col("second.unique_key").alias("second_key"),
            *AIRCRAFT_KEY,
            elapsed("first.last_seen", "second.first_seen").alias("gap_minutes"),
            (col("first.positions") + col("second.positions")).alias("positions"),
            col("second.status").alias("final_status"),
        )
        .filter(col("gap_minutes").between(0, MAX_MIDNIGHT_GAP_MINUTES))
    )


def leg_coverage(positions: DataFrame, legs: DataFrame, as_of: datetime) -> DataFrame:
    """Count legs and positions by flight date and leg class, including classes excluded from the flight lists."""
    position_counts = positions.groupBy(
        "unique_key", struct(*AIRCRAFT_KEY).alias("seen_as")
    ).count()
    counts_per_leg = (
        classify_legs(legs, as_of)
        .join(position_counts, "unique_key", "left")
        .groupBy("unique_key", "flight_date", "leg_class")
        .agg(
            F.sum("count").alias("positions"),
            F.sum(when(col("seen_as") != struct(*AIRCRAFT_KEY), col("count"))).alias(
                "mismatched"
            ),
        )
    )
    return counts_per_leg.groupBy("flight_date", "leg_class").agg(
        count("*").alias("legs"),
        zeroifnull(F.sum("positions")).alias("positions"),
        zeroifnull(F.sum("mismatched")).alias("mismatched_positions"),
        count_if(col("positions").isNull()).alias("untracked_legs"),
    )


def route_leg_and_position_counts(
    routes: DataFrame, legs: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count the legs of every route and the positions of those legs."""
    counts_per_leg = legs.select("callsign", "unique_key").join(
        positions.groupBy("unique_key").count(), "unique_key", "left"
    )
    return (
        union_by_name(counts_per_leg, routes.select("callsign"))
        .groupBy("callsign")
        .agg(
            count("unique_key").alias("legs"),
            zeroifnull(F.sum("count")).alias("positions"),
        )
    )


def daily_traffic(positions: DataFrame) -> DataFrame:
    """Count positions per day and estimate distinct aircraft, callsigns, polls and rolling 7-day aircraft.

    The positions are scanned once. The 7-day estimate merges the daily HyperLogLog sketches.
    """
    # The sketch ignores empty strings, so values are hashed first.
    aircraft_sketch, callsign_sketch, poll_sketch = (
        hll_sketch_agg(xxhash64(name), HLL_LG_CONFIG_K)
        for name in ("icao24", "callsign", "request_id")
    )
    daily_metrics = struct(
        count("*").alias("positions"),
        hll_sketch_estimate(aircraft_sketch).alias("aircraft"),
        hll_sketch_estimate(callsign_sketch).alias("callsigns"),
        hll_sketch_estimate(poll_sketch).alias("polls"),
    )
    daily_stats = positions.groupBy(utc_date("observed_at").alias("day")).agg(
        daily_metrics.alias("own"), aircraft_sketch.alias("sketch")
    )
    rolling_stats = (
        daily_stats.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("traffic_date"))
        .agg(
            F.max(when(col("days_later") == 0, col("own"))).alias("own"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft_7d"),
        )
    )
    return rolling_stats.dropna(subset="own").select(
        "traffic_date", "own.*", "aircraft_7d"
    )


def callsign_difference(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the callsigns present in only one of `positions` and `routes` (the symmetric difference)."""
    tagged_callsigns = union_by_name(
        positions.select("callsign", lit(True).alias("in_positions")),
        routes.select("callsign", lit(False).alias("in_positions")),
    )
    side = when(F.min("in_positions"), "positions_only").when(
        ~F.max("in_positions"), "routes_only"
    )
    return (
        tagged_callsigns.dropna(subset="callsign")
        .groupBy("callsign")
        .agg(side.alias("side"))
        .dropna(subset="side")
    )


def _arrivals_with_route(
    routes: DataFrame, legs: DataFrame, as_of: datetime
) -> DataFrame:
    return lookup_join(filter_plausible_arrivals(legs, as_of), routes, ["callsign"])


def _fraction_matching(condition: Column) -> Column:
    return count_if(condition) / count("*")
