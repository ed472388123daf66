"""Structured logging of job diagnostics: dropped columns, class proportions, scores and rejected input."""

import json
import logging

LOGGER = logging.getLogger("tablewright")


def report(topic: str, **facts) -> dict:
    """Log ``facts`` as one JSON line and return them.

    The log record also includes ``topic`` and ``facts`` as attributes for structured handlers.
    """
    payload = json.dumps(facts, default=str, ensure_ascii=False)
    LOGGER.info("%s %s", topic, payload, extra={"topic": topic, "facts": facts})
    return facts
