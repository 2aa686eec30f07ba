"""The boundary to the remote systems.

A sender is a function that makes one remote call. It returns the numeric id of whatever it
created, or ``None`` if the call creates nothing, and raises if the request is rejected. Senders run
on the executors, so they must be picklable.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

DRY_RUN_REJECTS_ONE_IN = 20


class Request(NamedTuple):
    """One outbound write.

    A task that loses its executor is run again, so a sender may see a request twice. It should
    pass ``request_key`` on as the call's idempotency key.
    """

    kind: str
    request_key: str
    target_id: str
    body: str
    attempt: int


Sender = Callable[[Request], int | str | None]


class Rejected(Exception):
    """The remote system refused a request."""


def dry_run_sender(request: Request) -> int:
    """Answer without any network, and always alike for the same request key.

    One key in twenty is rejected, so that a dry run also shows how failures spread.
    """
    return _simulate_response(request.request_key)


def flaky_dry_run_sender(request: Request) -> int:
    """Like ``dry_run_sender``, but a rejection is transient: each attempt has its own fate."""
    suffix = f"#{request.attempt}" if request.attempt > 1 else ""
    return _simulate_response(request.request_key + suffix)


def validating_dry_run_sender(request: Request) -> int:
    """Give the ids of ``dry_run_sender``, but reject just the bodies that billing would."""
    body = json.loads(request.body)
    if "email" in body and ("@" not in body["email"] or " " in body["email"]):
        raise Rejected("the email is no address")
    if any(float(tier["unit_price"]) < 0 for tier in body.get("prices", ())):
        raise Rejected("a price is negative")
    if body.get("components") == []:
        raise Rejected("there is nothing to subscribe to")
    return _generate_fake_id(request.request_key)


def _generate_fake_id(text: str) -> int:
    return int(hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()[:15], 16)


def _simulate_response(text: str) -> int:
    number = _generate_fake_id(text)
    if number % DRY_RUN_REJECTS_ONE_IN == 0:
        raise Rejected("turned down by the dry run")
    return number


def send_batches(
    sender: Sender, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send one task's requests and yield their receipts. A failure stops no other request."""
    reply_type = pa.struct(
        {"ok": pa.bool_(), "created_id": pa.int64(), "error": pa.string()}
    )
    for batch in batches:
        requests = map(Request, *(batch[name].to_pylist() for name in Request._fields))
        replies = pa.array([_send(sender, request) for request in requests], reply_type)
        yield pa.record_batch(
            [batch["request_key"], batch["attempt"], *replies.flatten()],
            names=["request_key", "attempt", *(field.name for field in reply_type)],
        )


def _send(sender: Sender, request: Request) -> tuple[bool, int | None, str | None]:
    try:
        reply = sender(request)
    except Exception as error:
        return False, None, f"{type(error).__name__}: {error}"
    if reply is None:
        return True, None, None
    if re.fullmatch("[0-9]{1,19}", str(reply)) and int(reply) < 2**63:
        return True, int(reply), None
    # The call went through, so it mustn't be made again, whatever came back.
    return True, None, f"accepted, but {reply!r} is no 64-bit id"
