"""Downstream consumers for ``batch_delivery``.  A consumer takes one JSON
message and returns a truthy value (or None) when it took it; it raises or
returns False otherwise.  Consumers run on executors, one call per row."""

from __future__ import annotations

import json
import urllib.request


def json_object_consumer(message: str) -> bool:
    """Takes a message whose text parses to a JSON object."""
    return isinstance(json.loads(message), dict)


class HttpConsumer:
    """POSTs each message as JSON to ``url`` with a per-call timeout; a non-2xx
    answer or a network error counts as a failed send (no retry)."""

    def __init__(self, url: str, timeout: float = 10.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, message: str) -> bool:
        req = urllib.request.Request(self.url, data=message.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return 200 <= resp.status < 300
