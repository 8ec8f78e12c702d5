"""The end-to-end load: run the staging, dimension and fact steps for each delivery in order.

Each step commits its tables atomically and reads only committed tables, so a run that fails at any
point can be recovered by rerunning it. Reruns are idempotent except for ``loaded_at``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from starchart.feeds.resources import CATEGORIES
from starchart.functions.vocabulary import Vocabulary
from starchart.plans.dimensions import DimensionReport, load_dimensions
from starchart.plans.facts import QualityReport, load_facts
from starchart.plans.staging import (
    PreparedBatch,
    StagingReport,
    commit_staging,
    prepare_deliveries,
)
from starchart.plans.warehouse import Warehouse
from starchart.sources.deliveries import Delivery

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Reports from the three steps of one run."""

    staging: StagingReport
    dimensions: list[DimensionReport]
    quality: QualityReport


def load_deliveries(
    warehouse: Warehouse,
    deliveries: Iterable[Delivery],
    categories: Vocabulary = CATEGORIES,
) -> list[RunReport]:
    """Load deliveries in chronological order.

    Nothing is loaded if any delivery is missing or older than the latest run. A quality gate
    failure ends only its own run. Any other failure is raised, because a later delivery must not
    be loaded ahead of one that is still incomplete.
    """
    batches = prepare_deliveries(warehouse, deliveries, categories)
    return [complete_run(warehouse, batch) for batch in batches]


def find_pending_runs(
    warehouse: Warehouse, load_times: Iterable[datetime]
) -> tuple[list[datetime], list[datetime]]:
    """Return the unfinished load times as ``(pending, late)``, each in chronological order.

    A late delivery is older than the latest run. It is logged and skipped so that it does not block
    subsequent deliveries. To load it anyway, redeliver it with a new load time.
    """
    unfinished = sorted(
        load_time for load_time in load_times if not warehouse.has_finished(load_time)
    )
    late = list(filter(warehouse.is_overtaken, unfinished))
    for load_time in late:
        log.error(
            "the delivery of %s is older than the latest run, and is not loaded",
            load_time,
        )
    return unfinished[len(late) :], late


def complete_run(warehouse: Warehouse, batch: PreparedBatch) -> RunReport:
    """Commit a batch's staging tables, merge the dimensions, then upsert and validate the facts."""
    try:
        return RunReport(
            commit_staging(warehouse, batch),
            load_dimensions(warehouse, batch.load_time),
            load_facts(warehouse, batch.load_time),
        )
    except Exception as error:
        log.error(
            "run %s stopped; its unfinished step changed nothing: %s",
            batch.load_time,
            error,
        )
        raise
