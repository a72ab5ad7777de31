"""All jobs by name. A job takes a session and a data folder, and returns its result."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import jobs as report_jobs
from playmart.maintenance import jobs as upkeep_jobs
from playmart.models import jobs as model_jobs
from playmart.plans import jobs as load_jobs
from playmart.quality import jobs as quality_jobs
from playmart.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

# Every public function that a ``jobs`` module defines is a job.
JOBS: dict[str, Job] = {
    name: member
    for module in (
        load_jobs,
        quality_jobs,
        upkeep_jobs,
        report_jobs,
        model_jobs,
        stream_jobs,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def parameters(job: Job) -> dict[str, object]:
    """A job's optional parameters with their defaults."""
    declared = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in declared
        if parameter.default is not parameter.empty
    }


def parse_arguments(job: Job, texts: Mapping[str, str]) -> dict[str, object]:
    """Values for a job's parameters, each read from text as the type of its default."""
    defaults, arguments = parameters(job), {}
    for name, text in texts.items():
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        kind = type(defaults[name])
        arguments[name] = (
            kind.fromisoformat(text) if issubclass(kind, date) else kind(text)
        )
    return arguments


def get_docstring_summary(function: Callable) -> str:
    """The first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
