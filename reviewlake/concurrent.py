"""Independent Spark jobs submitted together from driver threads.

Spark's scheduler accepts jobs from several threads at once, so independent
outputs (the five feeds, the five document exports, the tables of a
dependency report) share the cluster instead of waiting for each other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_JOBS = 5


def run_all(tasks: Mapping[str, Callable[[], object]],
            workers: int = MAX_CONCURRENT_JOBS) -> tuple[dict[str, object], dict[str, BaseException]]:
    """Run every task; return results and failures, each keyed by task name.

    A failing task does not stop the others.
    """
    results: dict[str, object] = {}
    failures: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except BaseException as exc:  # collected and reported by the caller
                failures[name] = exc
    return results, failures
