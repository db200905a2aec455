"""Named jobs: functions of `(spark, data_dir)` that return a DataFrame and can be run by name."""

from __future__ import annotations

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from stallworks.scratch import scratch_scope
from stallworks.session import configure

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "learning",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line, and have it configure the session it is given.

    The result of a job that `stores_output` must read only that output and the inputs, because
    the job's scratch tables are freed when it returns.
    """

    @functools.wraps(function)
    def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        with scratch_scope(spark) if stores_output(function) else nullcontext():
            return function(configure(spark), data_dir, *args, **options)

    _JOBS[function.__name__] = run
    return run


def stores_output(function: Job) -> bool:
    """Whether a job writes tables or models, and so takes an `output_dir`."""
    return "output_dir" in inspect.signature(function).parameters


def job_parameters(function: Job) -> dict[str, object]:
    """A job's parameters beyond its folders, with their defaults."""
    parameters = list(inspect.signature(function).parameters.values())[2:]
    return {each.name: each.default for each in parameters if each.name != "output_dir"}


def all_jobs() -> dict[str, Job]:
    """Every job of the marketplace, by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"stallworks.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
