"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from spikeyard.plans import (
    behavior,
    graph,
    ingest,
    ingest_steps,
    learning,
    lookups,
    maintenance,
    reports,
    responses,
    search,
    spikes,
)
from spikeyard.streaming import jobs as streaming

Job = Callable[..., DataFrame]

AREAS = (
    ingest,
    ingest_steps,
    reports,
    graph,
    search,
    lookups,
    spikes,
    responses,
    behavior,
    learning,
    streaming,
    maintenance,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in a module that take `spark` and `data_dir` first."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in AREAS for name, job in discover_jobs(module).items()}
