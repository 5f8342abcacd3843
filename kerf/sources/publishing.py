"""Commit protocol for partitioned tables that prevents lost or duplicate rows after a crash.

A change is first staged under `_staged`, then committed by writing a small marker file that lists
the partitions it replaces. Only then are the old partitions moved out and the new files moved in,
using renames that any later writer can resume. As with Spark's own committer, renames must be
atomic.

A process only deletes files that it wrote itself. Replaced files from earlier processes remain under
`_replaced`, and their uncommitted changes remain under `_staged`. Readers ignore both.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from kerf.distributed.paths import Folder, generate_unique_path

STAGED, REPLACED = "_staged", "_replaced"
COMMIT, OLD = "_commit", "_old"
# Spark includes a per-write UUID in the name of each data file.
WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})[^/]*\Z")

_own_changes: set[str] = set()
_own_writes: set[str] = set()


@dataclass(frozen=True)
class Change:
    """A staged write to a table, stored at `path` relative to the table root."""

    table: Folder
    path: str

    @classmethod
    def begin(cls, table: Folder) -> Change:
        """Start a change with a unique staging path."""
        change = cls(table, generate_unique_path(STAGED, "change"))
        _own_changes.add(change.path)
        return change

    @classmethod
    def all_of(cls, table: Folder) -> list[Change]:
        """List all staged changes, whether in progress or orphaned by a crash."""
        return [cls(table, f"{STAGED}/{name}") for name in sorted(table.names(STAGED))]

    @property
    def committed(self) -> bool:
        """Whether the commit marker exists."""
        return self.table.exists(f"{self.path}/{COMMIT}")

    def superseded(self) -> list[str]:
        """Return the partitions that this committed change replaces but has not yet moved out."""
        partitions = self.table.read_text(f"{self.path}/{COMMIT}").splitlines()
        return [
            name
            for name in partitions
            if not self.table.exists(f"{self.path}/{OLD}/{name}")
        ]

    def commit(self, replaced_partitions: Iterable[str]) -> None:
        """Commit the staged files by writing a marker that lists the partitions they replace."""
        _own_writes.update(WRITE_ID.findall(next(self.table.files(self.path), "")))
        self.table.write_text(f"{self.path}/{COMMIT}", "\n".join(replaced_partitions))

    def settle(self) -> None:
        """Finalize the change if it is committed; otherwise delete it if this process owns it."""
        if self.committed:
            for name in self.superseded():
                self.table.move(name, f"{self.path}/{OLD}/{name}")
            self._move_in(".")
            self._retire()
        elif self.path in _own_changes:
            self.table.delete(self.path)
        _own_changes.discard(self.path)

    def _move_in(self, folder: str) -> None:
        for name in self.table.names(f"{self.path}/{folder}") - {COMMIT, OLD}:
            if self.table.exists(entry := f"{folder}/{name}"):
                self._move_in(entry)
            else:
                self.table.move(f"{self.path}/{entry}", entry)

    def _retire(self) -> None:
        owns_all_files = self.path in _own_changes
        if self.table.exists(old_dir := f"{self.path}/{OLD}"):
            for file in self.table.files(old_dir):
                if _own_writes.intersection(WRITE_ID.findall(file)):
                    self.table.delete(file)
                else:
                    owns_all_files = False
        if owns_all_files:
            self.table.delete(f"{self.path}/{COMMIT}")
            self.table.delete(self.path)
        else:
            self.table.move(self.path, self.path.replace(STAGED, REPLACED, 1))
