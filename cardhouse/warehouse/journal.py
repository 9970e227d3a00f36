"""Journal of a warehouse's nightly runs and their completed steps."""

from dataclasses import dataclass
from datetime import date

from cardhouse.sources.filesystem import HadoopPath
from cardhouse.warehouse.store import Warehouse

STEPS = (
    "stage",
    "store_facts",
    "merge_histories",
    "report",
    "archive",
    "advance_marks",
)


@dataclass(frozen=True)
class Run:
    """A nightly run, stored in ``_runs/<number>_<date>`` with a marker file per completed step."""

    warehouse: Warehouse
    name: str

    @property
    def date(self) -> date:
        return date.fromisoformat(self.name.partition("_")[2])

    def steps_left(self) -> list[str]:
        completed_steps = _journal_path(self.warehouse, self.name).names()
        return [step for step in STEPS if step not in completed_steps]

    def record(self, step: str) -> None:
        _journal_path(self.warehouse, self.name, step).touch()


def list_runs(warehouse: Warehouse) -> list[Run]:
    """Return all started runs, oldest first."""
    return [Run(warehouse, name) for name in _journal_path(warehouse).names()]


def get_unfinished_run(warehouse: Warehouse) -> Run | None:
    """Return the latest run if it has pending steps. Earlier runs are always complete."""
    return next((run for run in list_runs(warehouse)[-1:] if run.steps_left()), None)


def begin_run(warehouse: Warehouse, run_date: date) -> Run:
    """Record the start of a new run."""
    run = Run(warehouse, f"{len(list_runs(warehouse)) + 1:06d}_{run_date}")
    run.record("begun")
    return run


def _journal_path(warehouse: Warehouse, *segments: str) -> HadoopPath:
    return HadoopPath(warehouse.spark, "/".join([warehouse.root, "_runs", *segments]))
