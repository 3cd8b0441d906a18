"""DuckDB subqueries shared by the SQL reference implementations of the predefined queries.

The SQL favors simplicity over scalability so that tests can validate the Spark plans
against it. Timestamps are read as timezone-naive UTC values.
"""


def utc_subquery(table: str, column: str) -> str:
    """Return a subquery for `table` with the timestamp `column` in UTC, regardless of the session time zone."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us({column})) AS {column}) FROM {table})"


AS_OF = "TIMESTAMP '2026-03-15 02:00:00'"
LEGS = utc_subquery("flight_dynamic", "last_update")
POSITIONS = utc_subquery("live_data", "observed_at")
LOADS = f"(SELECT DISTINCT * FROM {utc_subquery('pending_loads', 'observed_at')})"
SNAPSHOTS = f"(SELECT DISTINCT * FROM {utc_subquery('state_snapshots', 'observed_at')})"
WEATHER_COLUMNS = "temperature, wind_speed, gust_speed, visibility, cloud_coverage, rain, global_condition"


def repaired_legs_sql(legs: str = LEGS, as_of: str = AS_OF) -> str:
    """Return a subquery for `legs` with repaired timestamps, delays, repair flags and `leg_class` at `as_of`."""
    time_cols = {
        "ds": "departure_scheduled",
        "da": "departure_actual",
        "ps": "arrival_scheduled",
        "pa": "arrival_actual",
    }
    timestamp_exprs = ", ".join(
        f"CASE WHEN regexp_full_match({time_col}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN flight_date + TRY_CAST({time_col} AS TIME) END AS {alias}"
        for alias, time_col in time_cols.items()
    )
    return f"""(
    SELECT *, {timestamp_exprs},
        coalesce(status IN ('en route', 'arrived') AND ds > {as_of} + INTERVAL 6 HOUR, false) AS fix1,
        coalesce(fix1 AND (da > {as_of} + INTERVAL 6 HOUR OR pa > {as_of} + INTERVAL 6 HOUR), false) AS fix2,
        ds - to_days(fix1::INT) AS departure_scheduled_ts,
        coalesce(NOT fix1 AND da < ds, false) AS fix3,
        da + to_days(fix3::INT - fix2::INT) AS departure_actual_ts,
        coalesce(ps < ds, false) AS fix4,
        ps + to_days(fix4::INT - fix1::INT) AS arrival_scheduled_ts,
        coalesce(pa - to_days(fix2::INT) < departure_actual_ts, false) AS fix5,
        pa + to_days(fix5::INT - fix2::INT) AS arrival_actual_ts,
        epoch(departure_actual_ts - departure_scheduled_ts) / 60 AS departure_difference,
        epoch(arrival_actual_ts - arrival_scheduled_ts) / 60 AS arrival_difference,
        CASE WHEN status = 'arrived' THEN if(arrival_difference IS NULL, 'no_delay', 'done')
             WHEN status NOT IN ('departing', 'en route') THEN 'other'
             WHEN pa IS NULL AND arrival_scheduled_ts < {as_of} AND last_update < {as_of} - INTERVAL 2 HOUR
             THEN 'stale' ELSE 'current' END AS leg_class,
        CASE leg_class WHEN 'done' THEN 'historical' WHEN 'current' THEN 'live' END AS timeline
    FROM {legs})"""


REPAIRED_LEGS = repaired_legs_sql()
CURRENT_LEGS = f"(SELECT * FROM {REPAIRED_LEGS} WHERE leg_class = 'current')"
ARRIVALS = f"(SELECT * FROM {REPAIRED_LEGS} WHERE leg_class = 'done' AND arrival_difference BETWEEN -60 AND 300)"
CURRENT_POSITIONS = f"(SELECT * FROM {POSITIONS} SEMI JOIN {CURRENT_LEGS} USING (unique_key, callsign, icao24))"


def _fields(table: str) -> str:
    return f"""(
    SELECT record_no, list_transform(
        regexp_extract_all(record_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')) AS f
    FROM {table} WHERE record_no > (SELECT min(record_no) FROM {table}))"""


AIRPORTS = f"""(
    SELECT f[1] AS airport_code, f[2] AS airport_name, TRY_CAST(f[3] AS DOUBLE) AS latitude,
           TRY_CAST(f[4] AS DOUBLE) AS longitude, f[5] AS country_code
    FROM {_fields("airport_csv")}
    WHERE len(f) = 6 AND length(f[1]) <= 10 AND coalesce(length(f[5]), 0) <= 5
      AND (f[3] IS NULL OR isfinite(latitude)) AND (f[4] IS NULL OR isfinite(longitude))
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY record_no) = 1)"""

COUNTRIES = f"""(
    SELECT f[2] AS country_name, min(f[5]) AS country_code FROM {_fields("country_csv")}
    WHERE len(f) = 52 AND f[2] IS NOT NULL AND coalesce(length(f[5]), 0) <= 5 GROUP BY 1)"""
