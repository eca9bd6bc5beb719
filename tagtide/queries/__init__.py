"""Built-in reports. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory holds the input tables as `<name>.parquet`. Reports that run a job write to a new
output directory under `spark.checkpoint.dir`, so inputs are never modified. Streaming reports
process all available input first. A `<REPORT>_SQL` constant holds the equivalent DuckDB query.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tagtide.queries import (
    activity,
    catalog,
    estimates,
    hygiene,
    ingest,
    learning,
    live,
    messages,
    network,
    popularity,
    snapshots,
    store,
    timeline,
    trending,
)

_MODULES = (
    *(ingest, store, popularity, snapshots, timeline),
    *(messages, trending, live, activity),
    *(catalog, hygiene, network, estimates, learning),
)

# Registry of reports by name, built from the public functions of the modules above.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
