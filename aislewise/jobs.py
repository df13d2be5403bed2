"""Registry of predefined jobs by name, for the CLI and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from aislewise.plans import (
    baskets,
    content,
    layout,
    learning,
    mining,
    offers,
    preparation,
    reports,
    streams,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (
        preparation,
        reports,
        baskets,
        mining,
        content,
        offers,
        layout,
        learning,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_job_options(job: Job) -> dict[str, Any]:
    """Return the job's parameters and their defaults, excluding the session and the data directory."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
