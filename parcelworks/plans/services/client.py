"""Executor-side HTTP client with rate limiting, retries and token authentication."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa

# Sentinel status for a call that received no HTTP response.
NO_ANSWER = 0
TIMEOUT_SECONDS = 30
ANSWERS = pa.schema(
    dict(
        call_id=pa.string(),
        http_status=pa.int32(),
        body=pa.string(),
        tries=pa.int32(),
        outcome=pa.string(),
    )
)
DELIVERED = "delivered"
REJECTED = "rejected"
FAILED = "failed"
# Transient client errors unrelated to the command itself: unauthorized, forbidden, timeout and rate limited.
_PASSING_ERRORS = (401, 403, 408, 429)


def send_http(
    method: str, url: str, headers: dict[str, str], body: str | None
) -> tuple[int, str]:
    """Send one HTTP request and return the response status and body."""
    request = urllib.request.Request(
        url, None if body is None else body.encode(), method=method
    )
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as http_error:
        return http_error.code, http_error.read().decode(errors="replace")
    except (OSError, HTTPException) as error:
        return NO_ANSWER, str(error)


@dataclass(frozen=True)
class Service:
    """Endpoint, rate limit, retry and authentication settings for a service."""

    base_url: str
    calls_per_second: float = 20.0
    """Job-wide rate limit, split evenly across ``connections``."""
    connections: int = 8
    attempts: int = 4
    backoff_seconds: float = 0.5
    token_path: str | None = None
    """Path of the access token endpoint, if the service requires a token."""
    secret_variable: str = "PARCELWORKS_SERVICE_SECRET"
    """Executor environment variable that holds the ``Authorization`` header value for token requests."""
    transport: Callable[[str, str, dict[str, str], str | None], tuple[int, str]] = (
        send_http
    )
    prepare: Callable | None = None
    """Hook that transforms the calls DataFrame before execution, for example to add headers from another table."""


class ServiceClient:
    """Per-task HTTP client, throttled to its share of the job's rate limit."""

    def __init__(self, service: Service):
        self.service = service
        self.authorization: dict[str, str] = {}
        self.free_at = time.monotonic()

    def _send(
        self, method: str, path: str, headers: dict[str, str], body: str | None
    ) -> tuple[int, str]:
        if (wait_seconds := self.free_at - time.monotonic()) > 0:
            time.sleep(wait_seconds)
        self.free_at = (
            time.monotonic() + self.service.connections / self.service.calls_per_second
        )
        return self.service.transport(
            method, self.service.base_url + path, headers, body
        )

    def _attempt(
        self, method: str, path: str, headers: dict[str, str], body: str | None
    ) -> tuple[int, str]:
        if self.service.token_path and not self.authorization:
            token_headers = {
                "Authorization": os.environ.get(self.service.secret_variable, "")
            }
            status, token_response = self._send(
                "GET", self.service.token_path, token_headers, None
            )
            if status in (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN):
                raise PermissionError(
                    f"the service refused the secret in {self.service.secret_variable}"
                )
            if status != HTTPStatus.OK:
                return NO_ANSWER, "no access token"
            self.authorization = {
                "Authorization": json.loads(token_response)["Authorization"]
            }
        return self._send(method, path, headers | self.authorization, body)

    def call(
        self, method: str, path: str, headers: dict[str, str], body: str | None
    ) -> tuple[int, str, int]:
        """Send a request and return the final status, response body and attempt count.

        Retries on rate limiting, server errors, connection failures and expired tokens.
        """
        for attempt in range(1, self.service.attempts + 1):
            status, text = self._attempt(method, path, headers, body)
            if status == HTTPStatus.UNAUTHORIZED and self.authorization:
                self.authorization = {}
            elif (
                status not in (NO_ANSWER, HTTPStatus.TOO_MANY_REQUESTS)
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                break
            elif attempt < self.service.attempts:
                time.sleep(self.service.backoff_seconds * 2 ** (attempt - 1))
        return status, text, attempt


def classify_response(status: int, text: str | None) -> str:
    """Classify a command's response as delivered, rejected or failed.

    A 2xx response counts as failed if it has a non-empty body that is not a JSON object, such as an error page.
    """
    if status // 100 != 2:
        return (
            REJECTED if status // 100 == 4 and status not in _PASSING_ERRORS else FAILED
        )
    try:
        payload = json.loads(text or "{}")
    except ValueError:
        return FAILED
    if not isinstance(payload, dict):
        return FAILED
    return REJECTED if payload.get("isSuccessful") is False else DELIVERED


def answer_calls(
    service: Service, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Execute a partition's calls in order with one client. After a command fails, skip the rest of its queue."""
    client = ServiceClient(service)
    blocked_queue = None
    for batch in batches:
        responses = []
        for call in batch.to_pylist():
            if call["queue"] == blocked_queue:
                continue
            status, text, attempts = client.call(
                call["method"], call["path"], dict(call["headers"]), call["body"]
            )
            outcome = (
                None if call["method"] == "GET" else classify_response(status, text)
            )
            blocked_queue = call["queue"] if outcome == FAILED else None
            responses.append(
                dict(
                    zip(
                        ANSWERS.names,
                        (call["call_id"], status, text, attempts, outcome),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(responses, ANSWERS)
