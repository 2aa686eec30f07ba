"""Lease-based locking between runs that share an output folder.

Each run writes its own lock file and then lists the others. It acquires the lock if no other lease
is active, and otherwise deletes its file. This needs no atomic create or rename, so it also works
on object stores. The holder renews its lease periodically; the lease of a killed run expires.
"""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from dealmeter.paths import TempPath, SharedPath

LEASE_SECONDS = 60.0
RENEWALS_PER_LEASE = 6

_log = logging.getLogger(__name__)


class LockTimeoutError(RuntimeError):
    """Timed out waiting for a lock held by another run."""


@contextmanager
def exclusive_lock(
    resource: SharedPath, wait_seconds: float, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the lock on ``resource`` during the block, waiting up to ``wait_seconds`` for it."""
    lock_dir = resource.parent / "_locks" / resource.name
    lock_file = lock_dir.new_child("claim")
    deadline = time.monotonic() + wait_seconds
    while not _try_acquire_lock(lock_dir, lock_file, lease_seconds):
        if time.monotonic() >= deadline:
            raise LockTimeoutError(f"another run is using {resource.uri}")
        time.sleep(random.uniform(0.1, 1.0))

    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / RENEWALS_PER_LEASE):
            try:
                lock_file.touch()
            except Py4JJavaError as error:
                _log.warning(
                    "could not renew %s, will try again: %s", lock_file.uri, error
                )

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lock_file.remove()


def _try_acquire_lock(
    lock_dir: SharedPath, lock_file: TempPath, lease_seconds: float
) -> bool:
    lock_file.touch()
    renewal_times = lock_dir.entries()
    now = renewal_times.pop(lock_file.name)
    if all(now - renewed_at > lease_seconds for renewed_at in renewal_times.values()):
        return True
    lock_file.remove()
    return False
