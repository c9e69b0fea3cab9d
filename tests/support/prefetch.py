"""Prefetch job results for parametrized tests.

Jobs on small tables spend most of their time in single-threaded query planning, so several are run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

MAX_CONCURRENT_JOBS = 6


@contextmanager
def prefetched(
    request, run: Callable[[str, str], object]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit ``run(job, scenario)`` for each selected test in the requesting module that has both parameters."""
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        (item.callspec.params.get("job"), item.callspec.params.get("scenario"))
        for item in selected_tests
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {case: pool.submit(run, *case) for case in cases if None not in case}
    finally:
        pool.shutdown(cancel_futures=True)
