"""Alerting job: evaluate the alert rules over all metric samples and persist the resulting states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightspark.monitoring.alerts import RULES, AlertRule, evaluate_alerts
from flightspark.sources.store import Store
from flightspark.tables import DOUBLE, TIMESTAMP, STRING, Table, record

ALERT_HISTORY = Table(
    "alert_history",
    record(
        site=STRING, rule_name=STRING, step_ts=TIMESTAMP, value=DOUBLE, state=STRING
    ),
    dated_by="step_ts",
)


def record_alert_history(
    store: Store, samples: DataFrame, rules: Sequence[AlertRule] = RULES
) -> None:
    """Evaluate `rules` over `samples` and overwrite `ALERT_HISTORY` with the resulting alert states."""
    with store.transaction() as txn:
        txn.replace(ALERT_HISTORY, evaluate_alerts(samples, rules))
