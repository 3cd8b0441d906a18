"""Pure-Python reference implementation of the ingestion pipeline, processing polls and rows sequentially.

It shares no code with the library and parses pages with the standard library's HTML parser.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timedelta
from html.parser import HTMLParser

WEATHER_RESPONSE_FIELDS = dict(
    temperature="temp_c",
    wind_speed="wind_kph",
    gust_speed="gust_kph",
    visibility="vis_km",
    cloud_coverage="cloud",
    rain="precip_mm",
)
STATE_VECTOR_INDEXES = dict(
    longitude=5,
    latitude=6,
    baro_altitude=7,
    velocity=9,
    vertical_rate=11,
    geo_altitude=13,
)
MAX_FIELD_LENGTHS = dict(callsign=10, icao24=10, airline_name=100, global_condition=100)
RUN_LOG_COUNTERS = (
    "extracted scrape_count direct_count closed_legs "
    "static_attempted static_written dynamic_attempted dynamic_written live_written"
)


class HtmlElement:
    def __init__(self, tag=None, classes=(), parent=None):
        self.tag = tag
        self.classes = classes
        self.parent = parent
        self.content = []
        self.nth = (
            1 + sum(isinstance(node, HtmlElement) for node in parent.content)
            if parent
            else 0
        )

    def text(self) -> str:
        return "".join(
            node if isinstance(node, str) else node.text() for node in self.content
        )

    def matches(self, selector: list[str]) -> bool:
        *prefix, last_part = selector
        tag, css_class, nth = re.fullmatch(
            r"(\w*)(?:\.(\w+))?(?::(\d+))?", last_part
        ).groups()
        if (
            tag not in ("", self.tag)
            or css_class not in (None, *self.classes)
            or nth not in (None, str(self.nth))
        ):
            return False
        if not prefix or prefix[-1] == ">":
            return not prefix or self.parent.matches(prefix[:-1])
        ancestor = self.parent
        while ancestor and not ancestor.matches(prefix):
            ancestor = ancestor.parent
        return ancestor is not None


class HtmlDocument(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.open, self.elements = HtmlElement(), []
        self.feed(re.sub(r"</?[a-zA-Z][^>]*\Z", "", html or ""))
        self.close()

    def handle_starttag(self, tag, attrs):
        element = HtmlElement(tag, (dict(attrs).get("class") or "").split(), self.open)
        self.open.content.append(element)
        self.elements.append(element)
        if tag not in ("br", "hr", "img", "meta"):
            self.open = element

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = None if element.tag == "div" else element.parent
        self.open = element.parent if element else self.open

    def handle_data(self, data):
        self.open.content.append(data)

    def first(self, selector: str) -> str | None:
        match = next(
            (element for element in self.elements if element.matches(selector.split())),
            None,
        )
        return match and match.text().strip().replace("\xa0", " ")


def extract_page_fields(html: str | None) -> dict:
    document = HtmlDocument(html)
    fields = {
        "has_details": document.first("div.flightPageDetails") is not None,
        "has_summary": document.first("div.flightPageSummary") is not None,
        "airline_text": document.first(
            "div.flightPageDetails > div:9 > div:2 > div > div > div:2 a"
        ),
        "status_text": document.first("div.flightPageSummaryStatus"),
    }
    for endpoint in ("origin", "destination"):
        fields[f"{endpoint}_text"] = document.first(
            f"div.flightPageSummary{endpoint.title()} .flightPageSummaryAirportCode span"
        )
    for event, outer_nth, inner_nth in (("departure", 2, 1), ("arrival", 4, 2)):
        selector = f"div:{outer_nth} > div.flightPageDataTimesParent > div:{inner_nth}"
        fields[f"{event}_scheduled_text"] = document.first(
            f"{selector} > div.flightPageDataAncillaryText > div > span"
        )
        fields[f"{event}_actual_text"] = document.first(
            f"{selector} > div.flightPageDataActualTimeText"
        )
    return fields


def parse_clock_time(text: str | None) -> str | None:
    if not (match := re.search(r"([0-9]{1,2}):([0-9]{2})([AP]M)?", text or "")):
        return None
    hour, minute = int(match[1]), int(match[2])
    if minute > 59 or hour not in (range(1, 13) if match[3] else range(24)):
        return None
    return f"{hour % 12 + 12 * (match[3] == 'PM') if match[3] else hour:02d}:{minute:02d}:00"


def build_route_row(page: dict, fields: dict) -> dict:
    texts = [
        fields[f"{name}_text"] if fields["has_details"] else None
        for name in ("airline", "origin", "destination")
    ]
    origin, destination = (
        text.upper() if re.fullmatch("[A-Z]{3}", (text or "").upper()) else None
        for text in texts[1:]
    )
    return dict(
        callsign=page["callsign"],
        airline_name=texts[0],
        origin_code=origin,
        destination_code=destination,
        commercial_flight=bool(texts[0] or origin or destination),
    )


def build_leg_row(page: dict, fields: dict, latest_leg: dict | None) -> dict | None:
    times = {
        name.removesuffix("_text"): parse_clock_time(text)
        for name, text in fields.items()
        if name.startswith(("departure", "arrival"))
    }
    if (
        page["icao24"] is None
        or not fields["has_summary"]
        or not times["departure_scheduled"]
    ):
        return None
    status_text = (fields["status_text"] or "").replace("\n", " ").lower()
    status_match = re.match(
        "(expected|scheduled|taxiing)|(en route|arriving|ready)|(just landed|landed|arrived)|()",
        status_text,
    )
    status = ["departing", "en route", "arrived", "unknown"][status_match.lastindex - 1]
    flight_date = page["fetched_at"].date()
    key = "_".join(
        [
            page["callsign"],
            page["icao24"],
            str(flight_date),
            times["departure_scheduled"][:5],
        ]
    )
    row = dict(
        unique_key=key,
        callsign=page["callsign"],
        icao24=page["icao24"],
        flight_date=flight_date,
        **times,
        status=status,
    )
    if status != "arrived":
        row["arrival_actual"] = None
    if latest_leg and latest_leg["unique_key"] == key:
        row.update(
            {
                name: latest_leg[name]
                for name in ("flight_date", *times)
                if latest_leg[name] is not None or "actual" not in name
            }
        )
    elif status in ("departing", "unknown"):
        row["departure_actual"] = None
    return row


def get_latest_leg(legs, callsign: str, icao24: str | None) -> dict | None:
    matching_legs = (
        leg for leg in legs if leg["callsign"] == callsign and leg["icao24"] == icao24
    )
    return max(
        matching_legs,
        key=lambda leg: (
            leg["flight_date"],
            leg["departure_scheduled"],
            leg["unique_key"],
        ),
        default=None,
    )


def _parse_json(body: str | None) -> dict:
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return {}


def _to_float(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def parse_sightings(snapshot: dict) -> list[dict]:
    sightings = []
    for vector_no, vector in enumerate(
        _parse_json(snapshot["body"]).get("states") or []
    ):
        fields = dict(enumerate(vector or []))
        sighting = {
            name: _to_float(fields.get(index))
            for name, index in STATE_VECTOR_INDEXES.items()
        }
        sighting.update(
            icao24=fields.get(0),
            callsign=(fields.get(1) or "").strip().upper(),
            on_ground=fields.get(8),
        )
        if sighting["callsign"].startswith("AFR") and None not in (
            sighting["longitude"],
            sighting["latitude"],
        ):
            sightings.append(
                dict(
                    sighting,
                    snapshot_id=snapshot["snapshot_id"],
                    vector_no=vector_no,
                    observed_at=snapshot["observed_at"],
                )
            )
    return sightings if snapshot["status_code"] == "200" else []


class ReferenceTracker:
    """Replay polls in order to build the expected routes, legs, appended positions and run log."""

    def __init__(self, routes, legs, snapshots, pages, responses):
        self.routes = {route["callsign"]: dict(route) for route in routes}
        self.legs = {leg["unique_key"]: dict(leg) for leg in legs}
        self.positions = []
        self.runs = []
        self.refusals = []
        pages = sorted(pages, key=lambda page: (page["fetched_at"], page["fetch_id"]))
        responses = sorted(
            responses,
            key=lambda response: (response["fetched_at"], response["response_id"]),
        )
        self._pages = {
            (page["snapshot_id"], page["callsign"], page["icao24"]): page
            for page in pages
            if page["icao24"] is not None
        }
        self._responses = {
            (
                response["snapshot_id"],
                response["latitude"],
                response["longitude"],
            ): response
            for response in responses
        }
        snapshots = [
            snapshot
            for _, snapshot in sorted(
                {snapshot["snapshot_id"]: snapshot for snapshot in snapshots}.items()
            )
        ]
        for poll_time in sorted({snapshot["observed_at"] for snapshot in snapshots}):
            self._poll(
                poll_time,
                [
                    snapshot
                    for snapshot in snapshots
                    if snapshot["observed_at"] == poll_time
                ],
            )

    def _poll(self, poll_time: datetime, snapshots: list[dict]) -> None:
        counts = Counter()
        pending_writes = {"scrape": [], "direct": []}
        for sighting in (
            sighting for snapshot in snapshots for sighting in parse_sightings(snapshot)
        ):
            latest_leg = get_latest_leg(
                self.legs.values(), sighting["callsign"], sighting["icao24"]
            )
            age = (
                poll_time - latest_leg["last_update"]
                if latest_leg and latest_leg["last_update"]
                else None
            )
            if (
                age is not None
                and age > timedelta(minutes=90)
                and latest_leg["status"] in ("departing", "en route")
            ):
                latest_leg["status"] = "arrived"
                counts["closed_legs"] += 1
            route = self.routes.get(sighting["callsign"], {})
            has_complete_route = (
                route.get("airline_name")
                and route.get("origin_code")
                and route.get("destination_code")
            )
            path = (
                "direct"
                if has_complete_route
                and age is not None
                and age <= timedelta(minutes=10)
                else "scrape"
            )
            counts.update(["extracted", f"{path}_count"])
            if path == "direct":
                pending_writes[path].append(
                    (sighting, "live", self._position(sighting, path, latest_leg))
                )
            elif page := self._pages.get(
                (sighting["snapshot_id"], sighting["callsign"], sighting["icao24"])
            ):
                fields = extract_page_fields(page["html"])
                if (route := build_route_row(page, fields))["commercial_flight"]:
                    pending_writes[path].append((sighting, "static", route))
                if leg := build_leg_row(page, fields, latest_leg):
                    pending_writes[path] += [
                        (sighting, "dynamic", leg),
                        (sighting, "live", self._position(sighting, path, leg)),
                    ]
        for sighting, target, row in (
            pending_writes["scrape"] + pending_writes["direct"]
        ):
            counts[f"{target}_attempted"] += 1
            if rejection_reason := self._refusal(target, row):
                self.refusals.append(
                    dict(
                        snapshot_id=sighting["snapshot_id"],
                        vector_no=sighting["vector_no"],
                        target=target,
                        outcome=rejection_reason,
                    )
                )
            else:
                counts[f"{target}_written"] += 1
                self._write(target, row, poll_time)
        source_error = all(snapshot["status_code"] != "200" for snapshot in snapshots)
        self.runs.append(
            dict(
                observed_at=poll_time,
                source_error=source_error,
                **{name: counts[name] for name in RUN_LOG_COUNTERS.split()},
            )
        )

    def _position(self, sighting: dict, path: str, leg: dict) -> dict:
        response = self._responses.get(
            (sighting["snapshot_id"], sighting["latitude"], sighting["longitude"])
        )
        weather = (
            _parse_json(response["body"]).get("current", {})
            if response and response["status_code"] == 200
            else {}
        )
        return dict(
            sighting,
            path=path,
            global_condition=weather.get("condition", {}).get("text"),
            **{
                name: _to_float(weather.get(field))
                for name, field in WEATHER_RESPONSE_FIELDS.items()
            },
            **{
                name: leg[name]
                for name in ("unique_key", "flight_date", "departure_scheduled")
            },
        )

    def _refusal(self, target: str, row: dict) -> str | None:
        if row.get("departure_scheduled") == "":
            return "skipped"
        if any(
            len(row.get(name) or "") > limit
            for name, limit in MAX_FIELD_LENGTHS.items()
        ):
            return "too_long"
        has_parent = {
            "static": True,
            "dynamic": row["callsign"] in self.routes,
            "live": row.get("unique_key") in self.legs,
        }
        return None if has_parent[target] else "no_parent"

    def _write(self, target: str, row: dict, poll_time: datetime) -> None:
        if target == "static":
            route = self.routes.setdefault(row["callsign"], dict(row))
            route.update(
                {
                    name: row[name]
                    for name in ("airline_name", "origin_code", "destination_code")
                    if row[name] not in (None, "Unknown Airline")
                }
            )
        elif target == "dynamic":
            leg = self.legs.setdefault(row["unique_key"], dict(row))
            leg.update(
                {
                    name: row[name]
                    for name in ("status", "departure_actual", "arrival_actual")
                    if row[name] is not None
                },
                last_update=poll_time,
            )
        else:
            self.positions.append(row)
