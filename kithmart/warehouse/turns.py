"""A lease-based distributed lock for mutual exclusion across threads and applications.

Each job writes markers to a shared folder to show that it is waiting for or holding the lock. It proceeds only if it
sees no other holder after writing its own marker, so the storage only needs list-after-write consistency.
Markers are timestamped and renewed by a heartbeat, so those of a killed application expire without cleanup.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from kithmart.sources.files import Folder

# How long a marker stays valid. Must exceed any application pause and any clock skew between applications.
LEASE_SECONDS = 180.0
POLL_INTERVAL_SECONDS = 0.2

_held_locks: ContextVar[frozenset[str]] = ContextVar("held_turns", default=frozenset())


@contextmanager
def acquire_lock(folder: Folder) -> Iterator[bool]:
    """Acquire the lock in FIFO order. Reentrant: yields False if this job or a parent job already holds it."""
    if folder.path in _held_locks.get():
        yield False
        return
    ticket = _LockTicket(folder)
    token = _held_locks.set(_held_locks.get() | {folder.path})
    try:
        ticket.acquire()
        yield True
    finally:
        _held_locks.reset(token)
        ticket.release()


class _LockTicket:
    def __init__(self, folder: Folder):
        self._folder = folder
        self._name = f"{time.time_ns()}-{uuid.uuid4().hex}"
        self._marks: list[Folder] = []
        self._released = threading.Event()
        self._renewal = threading.Thread(target=self._renew, daemon=True)

    def acquire(self) -> None:
        while True:
            if all(
                state == "waits" and ticket_id > self._name
                for ticket_id, state in self._rivals()
            ):
                self._mark("holds")
                if all(state == "waits" for _, state in self._rivals()):
                    self._renewal.start()
                    return
            self._mark("waits")
            self._withdraw(keep=1)
            time.sleep(POLL_INTERVAL_SECONDS)

    def release(self) -> None:
        self._released.set()
        if self._renewal.is_alive():
            self._renewal.join()
        self._withdraw(keep=0)

    def _renew(self) -> None:
        while not self._released.wait(LEASE_SECONDS / 6):
            self._mark("holds")
            # A concurrent listing may miss both the newest marker and the one being deleted, but not the one between.
            self._withdraw(keep=2)

    def _rivals(self) -> Iterator[tuple[str, str]]:
        for ticket_id, state, timestamp_ns in (
            marker.split("_") for marker in self._folder.glob("*_*_*")
        ):
            if (
                ticket_id != self._name
                and time.time_ns() - int(timestamp_ns) < LEASE_SECONDS * 1e9
            ):
                yield ticket_id, state

    def _mark(self, state: str) -> None:
        marker = self._folder / f"{self._name}_{state}_{time.time_ns()}"
        marker.create_temporary()
        self._marks.append(marker)

    def _withdraw(self, keep: int) -> None:
        while len(self._marks) > keep:
            self._marks.pop(0).discard()
