"""Registry of jobs by name: the job modules' public functions that take `spark` first and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerloom.plans import (
    audits,
    companies,
    comparisons,
    database,
    explore,
    imports,
    modelling,
    performance,
    quotes,
    returns,
)
from tickerloom.streaming import ingest, live_quotes, live_returns

_BATCH_MODULES = (
    imports,
    database,
    audits,
    companies,
    quotes,
    returns,
    performance,
    comparisons,
    modelling,
    explore,
)
_STREAM_MODULES = (ingest, live_quotes, live_returns)


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    return (
        next(iter(signature.parameters)) == "spark"
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (*_BATCH_MODULES, *_STREAM_MODULES)
    for name, member in vars(module).items()
    if _is_job(member, module.__name__)
}
