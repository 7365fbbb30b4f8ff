"""Named pipeline stages that add context to the logs and errors of long-running jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a stage fails, with the original exception chained as the cause."""

    def __init__(self, name: str, cause: Exception) -> None:
        super().__init__(f"stage '{name}' failed: {cause}")
        self.stage = name


@contextmanager
def stage(name: str) -> Iterator[None]:
    log.info("Stage %s started", name)
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error
    log.info("Stage %s finished", name)
