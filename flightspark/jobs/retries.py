"""Retry policies for unattended jobs."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from time import sleep
from typing import TypeVar

Result = TypeVar("Result")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retries:
    """Retry a failed operation up to `count` times, with a fixed `delay` between attempts."""

    count: int = 1
    delay: timedelta = timedelta(seconds=30)

    def __post_init__(self):
        if self.count < 0 or self.delay < timedelta(0):
            raise ValueError(f"cannot retry {self.count} times after {self.delay}")

    def wait_for_another(self, consecutive_failures: int) -> bool:
        """Return False if retries are exhausted. Otherwise sleep for `delay` and return True."""
        if consecutive_failures > self.count:
            return False
        sleep(self.delay.total_seconds())
        return True

    def run(self, description: str, action: Callable[[], Result]) -> Result:
        """Call `action` with retries and return its result. Re-raise the last error if every attempt fails."""
        for attempt in itertools.count(1):
            try:
                return action()
            except Exception as error:
                log.warning("attempt %d to %s failed: %s", attempt, description, error)
                if not self.wait_for_another(attempt):
                    raise


AT_ONCE = Retries(delay=timedelta(0))
