"""Registry of jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardledger import streaming
from wardledger.plans import (
    audits,
    care,
    claims,
    history,
    identity,
    incremental,
    intake,
    models,
    revenue,
    warehouse,
)

JOB_MODULES = (
    warehouse,
    intake,
    history,
    incremental,
    audits,
    revenue,
    claims,
    care,
    identity,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
