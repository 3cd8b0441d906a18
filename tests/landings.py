"""Synthetic feed responses and flight pages for tests."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

from flightspark.tables import (
    LEGS,
    PAGES,
    POSITIONS,
    ROUTES,
    SNAPSHOTS,
    WEATHER_RESPONSES,
    Table,
)
from tests.support import at, leg, make_position, make_route


def make_state_vector(icao24, callsign, longitude=1.5, latitude=2.5) -> list:
    return [
        icao24,
        callsign,
        "Nowhere",
        0,
        0,
        longitude,
        latitude,
        900,
        False,
        200.5,
        90,
        -1,
        [7],
        950.0,
        "1000",
        False,
        0,
    ]


def make_snapshot(minute: int, *aircraft_ids: str, status: str = "200") -> dict:
    """Build a snapshot of the given aircraft under callsign AFR1, using `minute` as both poll time and ID."""
    body = json.dumps(
        {"states": [make_state_vector(icao24, "AFR1") for icao24 in aircraft_ids]}
    )
    return dict(
        snapshot_id=minute, observed_at=at(minute), status_code=status, body=body
    )


def make_flight_page(
    airline="Test Air",
    origin="AAA",
    destination="BBB",
    status="En route",
    departure=("01:00", "01:05"),
    arrival=("03:00", "03:05"),
) -> str:
    """Build an HTML page in the site's layout. `departure` and `arrival` are (scheduled, actual) time pairs."""

    def render_times(scheduled: str, actual: str) -> str:
        return (
            f'<div><div class="flightPageDataActualTimeText">{actual}</div>'
            f'<div class="flightPageDataAncillaryText"><div>Planned <span>{scheduled}</span></div></div></div>'
        )

    def render_airport(endpoint: str, code: str) -> str:
        return f'<div class="flightPageSummary{endpoint}"><b class="flightPageSummaryAirportCode"><span>{code}</span></b></div>'

    airline_link = "" if airline is None else f"<a>{airline}</a>"
    return (
        f'<div class="flightPageSummary"><div class="flightPageSummaryStatus">{status}</div>'
        f"{render_airport('Origin', origin)}{render_airport('Destination', destination)}</div>"
        '<div class="flightPageDetails">'
        f'<hr><div><div class="flightPageDataTimesParent">{render_times(*departure)}</div></div>'
        f'<hr><div><div class="flightPageDataTimesParent"><br>{render_times(*arrival)}</div></div><br><br><br><br>'
        f"<div><br><div><div><div><br><div>{airline_link}</div></div></div></div></div></div>"
    )


def generate_conflicting_polls(seed: int, shared_keys: bool) -> dict[Table, list[dict]]:
    """Generate initial table rows and 24 polls that maximize conflicting updates among a few aircraft.

    Pages often have a blank airline, switch between leg keys and omit fields. With `shared_keys`, stored legs
    use other aircraft's keys, and two aircraft produce colliding keys.
    """
    choice = random.Random(seed).choice
    aircraft = [
        ("AFR1", "a"),
        ("AFR1", "b"),
        ("AFR1", "c"),
        ("AFR2", "a"),
        ("AFR2", "d"),
        ("AFR3", "e"),
        ("AFR3", "f"),
    ]
    aircraft += [("AFR1", None), ("AFR2", "far-too-long")] + [
        ("AFR1_X", "y"),
        ("AFR1", "X_y"),
    ] * shared_keys
    departure_times = ["01:00", "01:00", "01:00", "01:30", "00:30"]
    legs = [
        leg(
            "AFR1_a_2026-03-15_01:00",
            icao24="b" if shared_keys else "a",
            last_update=at(-4),
        ),
        leg(
            "AFR1_c_2026-03-15_01:30",
            icao24="c",
            departure_scheduled="",
            last_update=at(-80),
        ),
        leg(
            "AFR2_a_2026-03-15_01:30",
            callsign="AFR2",
            icao24="a",
            departure_scheduled="01:30:00",
            last_update=None,
        ),
        leg(
            "tomorrow",
            callsign="AFR2",
            icao24="d",
            flight_date=date(2026, 3, 16),
            last_update=at(-2),
        ),
    ]
    snapshots, pages, responses = [], [], []
    poll_time = at(0)
    for _ in range(24):
        for _ in range(2):
            snapshot_id = len(snapshots)
            observed_aircraft = [choice(aircraft) for _ in range(6)]
            body = json.dumps(
                {
                    "states": [
                        make_state_vector(icao24, callsign, longitude)
                        for longitude, (callsign, icao24) in enumerate(
                            observed_aircraft
                        )
                    ]
                }
            )
            snapshots.append(
                dict(
                    snapshot_id=snapshot_id,
                    observed_at=poll_time,
                    status_code=choice(["200"] * 6 + ["500"]),
                    body=body,
                )
            )
            for longitude, (callsign, icao24) in enumerate(observed_aircraft):
                fetch_fields = dict(
                    snapshot_id=snapshot_id,
                    fetched_at=poll_time + timedelta(seconds=choice([1, 2])),
                )
                html = make_flight_page(
                    airline=choice(
                        [
                            "Test Air",
                            "Other Air",
                            "",
                            "",
                            None,
                            "Unknown Airline",
                            "x" * 101,
                        ]
                    ),
                    origin=choice(["AAA", "ccc", "??"]),
                    destination=choice(["BBB", "??"]),
                    status=choice(
                        ["Scheduled", "En route", "En route", "Landed", "Diverted"]
                    ),
                    departure=(
                        choice([*departure_times, "soon"]),
                        choice(["", "", f"01:{len(pages) % 60:02d}"]),
                    ),
                    arrival=(
                        choice(["", "03:00", "03:30"]),
                        choice(["", f"03:{len(pages) % 60:02d}"]),
                    ),
                )
                pages.append(
                    dict(
                        fetch_fields,
                        fetch_id=len(pages),
                        callsign=callsign,
                        icao24=icao24,
                        html=choice([html, html, html, None]),
                    )
                )
                current_weather = {
                    "temp_c": len(responses),
                    "condition": {"text": choice(["Sunny"] * 9 + ["x" * 101])},
                }
                response_fields = dict(
                    latitude=2.5,
                    longitude=float(longitude),
                    status_code=choice([200, 200, 500]),
                    body=json.dumps({"current": current_weather}),
                )
                responses.append(
                    dict(fetch_fields, response_id=len(responses), **response_fields)
                )
        poll_time += timedelta(minutes=choice([2, 2, 2, 4, 4, 6, 10, 92]))
    return {
        ROUTES: [make_route("AFR1"), make_route("AFR2", origin_code=None)],
        LEGS: legs,
        POSITIONS: [make_position(40, legs[0])],
        SNAPSHOTS: snapshots + snapshots[:3],
        PAGES: pages + pages[:3],
        WEATHER_RESPONSES: responses + responses[:3],
    }
