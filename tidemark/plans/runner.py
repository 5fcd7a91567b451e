"""Run named jobs in order: only enabled ones, ascending by order, stopping at the
first error (which propagates to the caller), with the wall time of each."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field


@dataclass
class Job:
    name: str
    run: Callable[[], object]
    enabled: bool = True
    order: int = 0


@dataclass
class JobReport:
    name: str
    seconds: float
    result: object = field(repr=False, default=None)


def run_jobs(jobs: Sequence[Job]) -> list[JobReport]:
    """Run the enabled jobs sorted by ``order`` (stable for equal orders)."""
    reports = []
    for job in sorted((j for j in jobs if j.enabled), key=lambda j: j.order):
        started = time.perf_counter()
        result = job.run()
        reports.append(JobReport(job.name, round(time.perf_counter() - started, 3), result))
    return reports
