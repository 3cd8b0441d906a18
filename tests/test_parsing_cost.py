"""Tests that parsing expressions are evaluated only once. All payloads are synthetic."""

import pytest
from flightspark.sources.feed import STATE_VECTOR_INDEXES, extract_sightings
from flightspark.tables import SNAPSHOTS
from tests.landings import make_snapshot
from tests.support import make_df


def test_each_state_vector_field_is_extracted_once(spark, capsys):
    extract_sightings(make_df(spark, SNAPSHOTS, [make_snapshot(0, "aaa")])).explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("variant_get(") == len(STATE_VECTOR_INDEXES)
