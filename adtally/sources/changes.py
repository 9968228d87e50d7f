"""Update table partitions through directory renames, so each row is written only once.

A change is staged in ``<table>/_staging/<name>``:

- ``rows`` holds the replacement partitions; an empty directory deletes the partition.
- ``added`` holds files to append to their partitions.
- ``_READY`` is the commit marker. Every later step can safely be retried after a failure.

Overwritten partitions are backed up in ``replaced``, where an empty directory marks one that
did not exist. The completed change moves to ``<table>/_history/<name>``. No files are deleted,
so a change can be rolled back for as long as its history is retained.
"""

import uuid
from collections.abc import Iterable

from adtally.sources.filesystem import FileSystem

_READY = "_READY"


def new_change_name() -> str:
    """Generate a unique change name."""
    return uuid.uuid4().hex


class ChangeLog:
    """Staged and completed changes for the table at ``path``. Readers ignore their directories."""

    def __init__(
        self, fs: FileSystem, path: str, partition_by: tuple[str, ...]
    ) -> None:
        self._files = fs
        self._path = path
        self._levels = [f"{column}=*" for column in partition_by]

    def staging(self, name: str) -> str:
        """Return the staging directory for a change."""
        return f"{self._path}/_staging/{name}"

    def _history(self, name: str) -> str:
        return f"{self._path}/_history/{name}"

    def partitions(self, directory: str) -> list[str]:
        """List the partitions under ``directory`` as relative paths."""
        return self._list(directory, self._levels)

    def _list(self, directory: str, level_globs: list[str]) -> list[str]:
        matches = self._files.glob("/".join([directory, *level_globs]))
        return ["/".join(path.split("/")[-len(level_globs) :]) for path in matches]

    def staged(self) -> list[str]:
        """List the changes still in staging, whether committed or not."""
        return self._list(f"{self._path}/_staging", ["*"])

    def unfinished(self) -> list[str]:
        """List the changes that are committed but not fully applied."""
        markers = self._list(f"{self._path}/_staging", ["*", _READY])
        return [marker.partition("/")[0] for marker in markers]

    def is_finished(self, name: str) -> bool:
        """Return whether the named change is recorded in the history."""
        return self._files.exists(self._history(name))

    def stage_removal(self, name: str, partitions: Iterable[str]) -> None:
        """Mark ``partitions`` for deletion, except those with staged replacement rows."""
        for partition in partitions:
            self._files.create_folder(f"{self.staging(name)}/rows/{partition}")

    def commit(self, name: str) -> None:
        """Commit and apply a staged change, or resume an interrupted commit."""
        staging_dir = self.staging(name)
        self._files.touch(f"{staging_dir}/{_READY}")
        existing = set(self.partitions(self._path))
        backed_up = set(self.partitions(f"{staging_dir}/replaced"))
        for partition in self.partitions(f"{staging_dir}/rows"):
            target = f"{self._path}/{partition}"
            backup = f"{staging_dir}/replaced/{partition}"
            if partition in existing and partition not in backed_up:
                self._files.rename(target, backup)
            else:
                self._files.create_folder(backup)
            if self._files.has_entries(f"{staging_dir}/rows/{partition}"):
                self._files.rename(f"{staging_dir}/rows/{partition}", target)
        for file in self._list(f"{staging_dir}/added", [*self._levels, "part-*"]):
            self._files.rename(f"{staging_dir}/added/{file}", f"{self._path}/{file}")
        self._files.rename(staging_dir, self._history(name))

    def undo(self, name: str) -> list[str]:
        """Roll back a completed change and return the affected partitions. Idempotent."""
        if not self.is_finished(name):
            raise FileNotFoundError(
                f"{self._path} has no history of the change {name!r}"
            )
        rollback_name = f"{name}-undone"
        backup_dir = f"{self._history(name)}/replaced"
        if not self.is_finished(rollback_name):
            if self._files.exists(backup_dir):
                self._files.rename(backup_dir, f"{self.staging(rollback_name)}/rows")
            self.commit(rollback_name)
        return self.partitions(f"{self._history(rollback_name)}/replaced")
