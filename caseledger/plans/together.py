"""Running independent loads side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

Result = TypeVar("Result")

AT_ONCE = 4


def run_together(loads: list[Callable[[], Result]]) -> list[Result]:
    """The results of ``loads`` in their order.

    A load's fixed steps (planning, committing files) leave executors idle, which
    another load can use.  The first error is raised once all have ended.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return [load.result() for load in [pool.submit(load) for load in loads]]
