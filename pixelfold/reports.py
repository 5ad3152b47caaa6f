"""Logging for job status messages."""

from __future__ import annotations

import logging
import sys

log = logging.getLogger("pixelfold")


def log_info(message: object) -> None:
    """Log a message at INFO, falling back to stderr if this library's logger is neither configured nor silenced."""
    if log.level or log.isEnabledFor(logging.INFO):
        log.info("%s", message)
    else:
        print(f"{log.name}: {message}", file=sys.stderr)
