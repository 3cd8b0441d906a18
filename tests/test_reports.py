"""Tests that approximate aggregates stay within their error bounds and delay chains have no depth limit."""

from datetime import datetime, timedelta

from flightspark.operators.reports import knock_on_delay_chains
from flightspark.plans import reports
from flightspark.plans.inputs_sql import ARRIVALS
from flightspark.tables import LEGS, POSITIONS
from tests.support import T0, index_by_key, connect, make_df, leg, read_stored_rows


def test_approx_quantiles_are_within_error_bounds(spark, data):
    statement = f"SELECT airline_name, list(arrival_difference) FROM {ARRIVALS} JOIN flight_static USING (callsign) GROUP BY 1"
    delays = dict(connect(data).sql(statement).fetchall())
    estimates = index_by_key(
        reports.approx_delay_quantiles(spark, data), "airline_name"
    )

    assert estimates.keys() == delays.keys()
    for airline, values in delays.items():
        assert estimates[airline]["flights"] == len(values)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p95": 0.95}.items():
            estimate = estimates[airline][name]
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= quantile + 0.01
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= quantile - 0.01
            )


def test_approx_traffic_counts_are_within_error_bounds(spark, data):
    positions = read_stored_rows(data, POSITIONS)
    estimates = index_by_key(reports.approx_daily_traffic(spark, data), "traffic_date")

    assert estimates.keys() == {row["observed_at"].date() for row in positions}
    assert sum(row["positions"] for row in estimates.values()) == len(positions)
    distinct_count_specs = {
        "aircraft": ("icao24", 1),
        "callsigns": ("callsign", 1),
        "polls": ("request_id", 1),
        "aircraft_7d": ("icao24", 7),
    }
    for day, estimate in estimates.items():
        for name, (column, window_days) in distinct_count_specs.items():
            exact = len(
                {
                    row[column]
                    for row in positions
                    if 0 <= (day - row["observed_at"].date()).days < window_days
                }
            )
            assert abs(estimate[name] - exact) <= max(2, 0.05 * exact)


def test_delay_chain_spanning_weeks_is_traced_to_root(spark):
    def make_delayed_leg(number: int, scheduled_departure: datetime) -> dict:
        offset_minutes = {
            "departure_scheduled": 0,
            "departure_actual": 20,
            "arrival_scheduled": 30,
            "arrival_actual": 50,
        }
        times = {
            name: f"{scheduled_departure + timedelta(minutes=offset):%H:%M:%S}"
            for name, offset in offset_minutes.items()
        }
        return leg(
            f"hop {number}",
            flight_date=scheduled_departure.date(),
            status="arrived",
            **times,
        )

    # Each turnaround is exactly at the 90-minute limit, except the one before leg 200, which exceeds it by a second.
    legs = [
        make_delayed_leg(
            number,
            datetime(2026, 1, 1) + timedelta(hours=2 * number, seconds=number >= 200),
        )
        for number in range(230)
    ]
    chains = index_by_key(
        knock_on_delay_chains(make_df(spark, LEGS, legs), T0), "unique_key"
    )

    actual = [
        (chains[f"hop {number}"]["root_key"], chains[f"hop {number}"]["depth"])
        for number in range(230)
    ]
    assert actual == [("hop 0", depth) for depth in range(200)] + [
        ("hop 200", depth) for depth in range(30)
    ]
