"""A single-writer directory lock that works on any file system without an external service."""

import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from postsieve import filesystem
from postsieve.errors import ConcurrentWriteError

# A writer that has not refreshed its marker file for this long is considered dead.
EXPIRY_SECONDS = 120.0

_PREFIX = "_writer_"
_held: ContextVar[frozenset["Lease"]] = ContextVar("held_leases", default=frozenset())


class Lease:
    """An exclusive write lease on a directory, backed by a numbered marker file with a heartbeat.

    Concurrent writers try to create the same marker, and the file system lets only one succeed. A
    killed writer leaves its marker behind, which is ignored once it expires.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._renewed_at = 0.0

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lease for a `with` block. Nested calls verify that it is still held.

        Raises:
            ConcurrentWriteError: another writer holds it, or it expired while this one was paused.
        """
        with ExitStack() as exit_stack:
            if self not in _held.get():
                self._acquire(exit_stack)
            elif self._has_lapsed():
                raise ConcurrentWriteError(
                    f"the lease on {self.folder} has lapsed; run the job again"
                )
            yield

    def _acquire(self, exit_stack: ExitStack) -> None:
        marker_id = (
            max((int(name.removeprefix(_PREFIX)) for name in self._marks()), default=0)
            + 1
        )
        name = f"{_PREFIX}{marker_id}"
        conflict_error = ConcurrentWriteError(
            f"another job is writing to {self.folder}"
        )
        marker_path = f"{self.folder}/{name}"
        requested_at = time.time()
        with filesystem.making(self.spark, marker_path):
            if not filesystem.create_mark(self.spark, marker_path):
                raise conflict_error
        exit_stack.callback(filesystem.remove_if_made_here, self.spark, marker_path)
        # Both timestamps come from the file system, so clock skew between writers is harmless.
        mtimes = self._marks()
        if mtimes.pop(name) - EXPIRY_SECONDS < max(mtimes.values(), default=0):
            raise conflict_error

        self._renewed_at, stop_event = requested_at, threading.Event()
        heartbeat = threading.Thread(
            target=self._renew, args=(marker_path, stop_event), daemon=True
        )
        heartbeat.start()
        exit_stack.callback(heartbeat.join)
        exit_stack.callback(stop_event.set)
        exit_stack.callback(_held.reset, _held.set(_held.get() | {self}))

    def _renew(self, marker_path: str, stop_event: threading.Event) -> None:
        while not stop_event.wait(EXPIRY_SECONDS / 6) and not self._has_lapsed():
            requested_at = time.time()
            filesystem.refresh_marker_file(self.spark, marker_path)
            self._renewed_at = requested_at

    def _has_lapsed(self) -> bool:
        return time.time() - self._renewed_at >= EXPIRY_SECONDS

    def _marks(self) -> dict[str, float]:
        return filesystem.get_modification_times(self.spark, self.folder, _PREFIX)
