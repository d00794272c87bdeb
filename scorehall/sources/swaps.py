"""Replace a folder that other tools read, or some of its partitions, by renaming.

New files are staged next to the target folder, so it never contains a partial write. Each part is
then swapped with two renames: target to backup, then staging to target. A failure between them is
rolled back immediately or, if the process was killed, when the folder is next opened. Every part is
therefore either entirely old or entirely new.

Nothing is deleted: replaced data is kept in `<folder>.deliveries`, subject to the owner's retention
policy. Renames must be atomic, as on HDFS or a mounted file system.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from scorehall.sources.files import Folder

WHOLE_FOLDER = ""

# Renames are I/O-bound, so many can run concurrently.
_CONCURRENT_RENAMES = 32


class SwappableFolder:
    """A folder whose parts can be swapped by a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = Folder(spark, path).uri
        parent, _, self._name = self.uri.rpartition("/")
        self._parent = Folder(spark, parent)
        self._finished = f"{self._name}.deliveries"
        self._running = f"{self._finished}/running"

    def entries(self) -> list[str]:
        """List the names of the files and subfolders visible to readers."""
        return self._parent.names(self._name)

    def recover(self) -> bool:
        """Recover from interrupted swaps and return whether there were any."""
        interrupted_runs = self._parent.names(self._running)
        for run_id in interrupted_runs:
            self._close(run_id)
        return bool(interrupted_runs)

    @contextmanager
    def replacing(self, parts: Sequence[str]) -> Iterator[str]:
        """Yield a staging path, then swap its `parts` into the target folder.

        A part is a partition folder `column=value`, or `WHOLE_FOLDER`. Parts with no staged data
        are removed from the target. A concurrent write to any of the parts aborts the whole swap.
        """
        run_id = uuid.uuid4().hex
        initial_sizes = _parallel_map(self._size, parts)
        try:
            yield self._parent.child(f"{self._running}/{run_id}/new")
            if _parallel_map(self._size, parts) != initial_sizes:
                raise RuntimeError(
                    f"{self.uri} was written to during the delivery; repeat it"
                )
            _parallel_map(partial(self._swap, run_id), parts)
        finally:
            self._close(run_id)

    def _size(self, part: str) -> int | None:
        target = f"{self._name}/{part}"
        return self._parent.size(target) if self._parent.exists(target) else None

    def _places(self, run_id: str, part: str) -> list[str]:
        """Return the target, backup and staging paths of a part."""
        folders = (
            self._name,
            f"{self._running}/{run_id}/old",
            f"{self._running}/{run_id}/new",
        )
        return [f"{folder}/{part}" for folder in folders]

    def _swap(self, run_id: str, part: str) -> None:
        target, backup, staging = self._places(run_id, part)
        self._parent.move(target, backup)
        self._parent.move(staging, target)

    def _undo_half_swap(self, run_id: str, part: str) -> None:
        target, backup, staging = self._places(run_id, part)
        if not self._parent.exists(staging):
            return
        if not self._parent.exists(target):
            self._parent.move(backup, target)
        # If the owner has since recreated the target, merge the backed-up files into it.
        for name in self._parent.names(backup):
            self._parent.move(f"{backup}/{name}", f"{target}/{name}")

    def _close(self, run_id: str) -> None:
        backup_entries = self._parent.names(f"{self._running}/{run_id}/old")
        parts = [name for name in backup_entries if "=" in name] or [WHOLE_FOLDER]
        _parallel_map(partial(self._undo_half_swap, run_id), parts)
        self._parent.move(f"{self._running}/{run_id}", f"{self._finished}/{run_id}")


def _parallel_map(func: Callable[[str], object], parts: Sequence[str]) -> list:
    with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
        futures = [pool.submit(func, part) for part in parts]
    return [future.result() for future in futures]
