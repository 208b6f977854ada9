"""Run independent fits concurrently, since training one tree level at a time rarely saturates a cluster."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_FITS = 8


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLEL_FITS,
) -> Iterator[tuple[Item, Result]]:
    """Yield `(item, func(item))` in completion order. On failure, calls that have not started are cancelled."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = {
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            ): item
            for item in items
        }
        for future in as_completed(futures):
            yield futures[future], future.result()
    finally:
        pool.shutdown(cancel_futures=True)
