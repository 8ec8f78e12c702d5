"""Registry of the jobs that run on a folder of tables, keyed by job name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starchart.analytics import jobs as analytics
from starchart.feeds import jobs as feeds
from starchart.learning import jobs as learning
from starchart.matching import jobs as matching
from starchart.plans import jobs as plans
from starchart.quality import jobs as quality

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (feeds, plans, quality, analytics, matching, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
