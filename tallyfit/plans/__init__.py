"""Batch jobs, one module per domain.

A job is a function ``job(spark, data_dir)`` that returns its result as a DataFrame. Jobs that also
write files take an optional ``output_dir`` or ``model_dir``; if it is omitted, they write to a new
directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Job = TypeVar("Job", bound=Callable)

JOBS: dict[str, Callable] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name and return it unchanged."""
    JOBS[function.__name__] = function
    return function
