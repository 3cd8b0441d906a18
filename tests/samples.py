"""Synthetic metric samples for tests."""

from __future__ import annotations

import random

from tests.support import at


def make_series(
    metric: str, values_by_minute: dict[float, float | None], **labels: str | None
) -> list[dict]:
    """Build the samples for one time series from values keyed by minute offset, without sample IDs."""
    return [
        dict(metric=metric, labels=list(labels.items()), ts=at(minute), value=value)
        for minute, value in values_by_minute.items()
    ]


def assign_sample_ids(samples: list[dict]) -> list[dict]:
    return [
        {**sample, "sample_id": sample_id} for sample_id, sample in enumerate(samples)
    ]


def generate_flapping_samples(seed: int = 1) -> list[dict]:
    """Generate four hours of samples spanning midnight in which every alert flaps, with gaps, counter resets and invalid values."""
    rng, samples = random.Random(seed), []
    levels_by_metric = {
        "airflow_scheduler_heartbeat": [0, 5],
        "airflow_pool_starving_tasks_selenium_pool": [20, 21],
        "etl_loaded_rows_run": [0, 3.3, 7.1],
        "ml_model_r2_score": [0.7, 0.8, 1],
        "ml_model_mae": [15, 16],
    }
    for site in ("north", None):
        for metric, levels in levels_by_metric.items():
            minute, value, values_by_minute = -240 + rng.random(), levels[0], {}
            while minute < 0:
                value = rng.choice([value] * 5 + levels)
                values_by_minute[minute] = rng.choice(
                    [value] * 20 + [None, float("nan"), float("inf")]
                )
                minute = rng.choice(
                    [minute + 0.7] * 20 + [minute // 2 * 2 + 2] * 10 + [minute + 13]
                )
            samples += make_series(
                metric, values_by_minute, site=site, status="production", spare=""
            )
            samples += make_series(
                metric,
                dict.fromkeys(list(values_by_minute)[::25], 99),
                status="production",
                site=site,
            )
        for upper_bound in ("0.1", "0.5", "0.50", "2", "+Inf", "high"):
            for handler in ("/a", "/b"):
                counts = {
                    minute: (minute + 60) % 23 * rng.uniform(4, 5)
                    for minute in range(-60, 0)
                    if rng.random() < 0.55
                }
                samples += make_series(
                    "http_request_duration_seconds_bucket",
                    counts,
                    site=site,
                    le=upper_bound,
                    handler=handler,
                )
    return assign_sample_ids(samples)
