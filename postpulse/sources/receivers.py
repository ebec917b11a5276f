"""Receivers that push leaderboards to a dashboard."""

from __future__ import annotations

import json
import logging
import urllib.parse
import urllib.request
from collections.abc import Callable, Sequence
from http.client import HTTPException

from postpulse.settings import ENDPOINTS

log = logging.getLogger(__name__)

Receiver = Callable[[str, dict[str, str]], None]
"""A callback that takes an endpoint name and the form fields to send to it."""


def push_board(
    receiver: Receiver, kind: str, labels: Sequence[str], counts: Sequence[int]
) -> None:
    """Send a full leaderboard as the fields `label` and `count`, each a JSON list in rank order."""
    receiver(
        ENDPOINTS[kind], {"label": json.dumps(labels), "count": json.dumps(counts)}
    )


def http_receiver(base_url: str, timeout_s: float = 1.0) -> Receiver:
    """Return a receiver that POSTs the fields as form data to `<base_url>/<endpoint>`.

    Failed requests are logged and not retried, since the next refresh sends a newer leaderboard.
    """

    def post(endpoint: str, fields: dict[str, str]) -> None:
        url = f"{base_url.rstrip('/')}/{endpoint}"
        try:
            urllib.request.urlopen(
                url, urllib.parse.urlencode(fields).encode(), timeout_s
            ).close()
        except (OSError, HTTPException) as error:
            log.warning("could not push a board to %s: %s", url, error)

    return post


def log_receiver(endpoint: str, fields: dict[str, str]) -> None:
    """Log each push at INFO level, for runs without a dashboard."""
    log.info("%s: %s", endpoint, fields)
