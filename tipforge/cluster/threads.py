"""Concurrent submission of independent Spark jobs, so stragglers don't leave the cluster idle."""

import contextlib
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class ResourceBudget:
    """A weighted semaphore that limits concurrent use of a resource such as memory."""

    def __init__(self, capacity: int):
        self._total = self._free = capacity
        self._changed = threading.Condition()

    @contextlib.contextmanager
    def share(self, amount: int) -> Iterator[None]:
        """Block until ``amount`` (capped at the capacity) is available and hold it until exit."""
        amount = min(amount, self._total)
        with self._changed:
            self._changed.wait_for(lambda: self._free >= amount)
            self._free -= amount
        try:
            yield
        finally:
            with self._changed:
                self._free += amount
                self._changed.notify_all()


@contextlib.contextmanager
def background(
    spark: SparkSession, parallelism: int
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits to a thread pool. Jobs inherit the caller's group and tags."""
    pool = ThreadPoolExecutor(parallelism)

    def submit(func: Callable, *args) -> Future:
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(func), *args
        )

    try:
        yield submit
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, parallelism: int = 8
) -> list:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    with background(spark, parallelism) as submit:
        futures = [submit(func, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Run zero-argument callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)
