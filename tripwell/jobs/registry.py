"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripwell.jobs import (
    key_audits,
    loads,
    models,
    planning,
    quality,
    record_models,
    recovery,
    reissues,
    reports,
    routes,
    safeguards,
    schemas,
    streams,
    tables,
    warehouse,
)

_JOB_MODULES = (
    planning,
    schemas,
    loads,
    safeguards,
    reissues,
    recovery,
    warehouse,
    streams,
    tables,
    record_models,
    key_audits,
    quality,
    reports,
    routes,
    models,
)

# A job is a public function whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
