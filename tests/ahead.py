"""Precompute query results for later tests. Small Spark jobs mostly wait, so they overlap well."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def computed_ahead(work: Callable, cases: Iterable[tuple]) -> Iterator[Callable]:
    """Yield a wrapper around `work` whose results for `cases` are precomputed in a thread pool.

    A case that is still queued runs in the calling thread, so running a single test stays fast.
    """
    pool = ThreadPoolExecutor(3)
    futures = {case: pool.submit(work, *case) for case in cases}
    try:
        yield lambda *case: (
            work(*case) if futures[case].cancel() else futures[case].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)
