"""Submit independent Spark jobs concurrently.

A run alternates between large scans and small dictionary jobs. Submitted sequentially, the small
jobs would leave most of the cluster idle.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently in the caller's job group and return their results in order."""
    first_step, *remaining_steps = steps
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step))
            for step in remaining_steps
        ]
        return [first_step(), *(future.result() for future in futures)]


class stage(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
