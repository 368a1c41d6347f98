"""Catalog of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leaksift.plans import (
    audits,
    estimates,
    hidden,
    learning,
    redaction,
    reports,
    rule_packs,
    scans,
    streams,
    triage,
    vault,
)

_JOB_MODULES = (
    scans,
    audits,
    redaction,
    hidden,
    triage,
    reports,
    vault,
    rule_packs,
    estimates,
    learning,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
