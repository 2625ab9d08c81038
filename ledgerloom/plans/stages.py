"""Sequential stage runner with retries and support for resuming interrupted jobs."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from ledgerloom.sources.files import Journal
from ledgerloom.sources.store import Store

log = logging.getLogger(__name__)

MAX_RETRIES = 2

Stages = Mapping[str, Callable[[], object]]


class StageFailed(RuntimeError):
    """Raised when a stage still fails after all retries."""


def run_stages(store: Store, job_name: str, run_date: date, stages: Stages) -> None:
    """Run the stages in order, resuming the last run if it is unfinished and matches job and date.

    Stages must be idempotent, since a job can be interrupted after a stage finishes but before
    its completion is recorded. Progress and failures are journaled under `runs`.
    """
    journal = Journal(store.root / "runs")
    run_id = f"{job_name} {run_date}"
    last_run = journal.read()
    completed = (
        last_run["done"]
        if last_run.get("run") == run_id and last_run["status"] != "succeeded"
        else []
    )

    def record_status(status: str, **details: str) -> None:
        journal.add({"run": run_id, "status": status, "done": completed, **details})

    for name, stage in stages.items():
        if name in completed:
            log.info("%s: stage %s was done before the restart", run_id, name)
            continue
        record_status("running", stage=name)
        try:
            _run_with_retries(f"{run_id}: stage {name}", stage)
        except Exception as error:
            record_status("failed", stage=name, error=repr(error))
            raise StageFailed(
                f"{run_id}: stage {name} failed {1 + MAX_RETRIES} times"
            ) from error
        completed.append(name)
    record_status("succeeded")


def _run_with_retries(description: str, stage: Callable[[], object]) -> None:
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            stage()
            return
        except Exception:
            if not retries_left:
                raise
            log.warning(
                "%s failed, %d retries left", description, retries_left, exc_info=True
            )
