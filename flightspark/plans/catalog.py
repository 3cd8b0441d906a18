"""Registry of predefined queries: every public function in the query modules, keyed by name."""

import inspect

from flightspark.plans import (
    ingest,
    loading,
    model,
    monitoring,
    reports,
    serving,
    streams,
)

QUERIES = {
    name: query
    for module in (ingest, loading, serving, reports, model, monitoring, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
