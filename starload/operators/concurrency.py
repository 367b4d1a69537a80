"""Submitting independent Spark jobs side by side, and sizing their tasks.

Small jobs (numbering a dimension, checking a placeholder) spend most of
their time in scheduling latency; Spark runs jobs from several driver
threads concurrently, so independent steps are submitted together.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_concurrently(*steps: Callable[[], Any], at_once: int | None = None) -> list[Any]:
    """Run the callables in threads, all or ``at_once`` at a time, and return their results in order.

    The driver holds the plans and broadcast tables of every step that runs,
    so long steps are better run a few at a time.

    The first exception raised by any step is raised here.
    """
    if len(steps) <= 1:
        return [s() for s in steps]
    with ThreadPoolExecutor(max_workers=at_once or len(steps)) as pool:
        futures = [pool.submit(s) for s in steps]
        return [f.result() for f in futures]


def broadcast_if_small(df, max_rows: int = 2_000_000):
    """Broadcast ``df`` when a count proves it holds at most ``max_rows`` rows.

    Used for maps bounded by design (calendar days, sales staff). Beyond the
    bound the frame is returned unhinted and the planner picks a shuffle
    join, so a larger map than expected costs time instead of failing a job.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


def tasks_for(df, rows_per_task: int = 500_000) -> int:
    """How many tasks to deal the rows of ``df`` to, so that each gets about ``rows_per_task``.

    Adaptive execution sizes tasks by compressed bytes. A task of short rows
    then gets many millions of them, which take thirty times their compressed
    size when they are sorted or hashed. ``repartition`` with this number
    keeps that bounded however large the table is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
