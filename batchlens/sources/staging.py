"""Staged writes that commit multiple directories together and recover from partial failures.

Spark writes under ``_staging``. The renames that move its output into place are then logged in
``_pending`` and executed. If the job fails partway, the next job to open the location completes the
remaining renames. Nothing is deleted: replaced data stays under ``_staging``, which can be cleaned
up whenever no job is writing.
"""

from __future__ import annotations

import json
import uuid

from batchlens.sources.folders import Folder

_PENDING, _LAST_WRITE = "_pending", "_last_write"


class StagedWrite:
    """A staged write. Paths are relative to the location; :meth:`draft` gives the staging path."""

    def __init__(self, folder: Folder):
        finish_pending_write(folder)
        self._folder = folder
        self._root = f"_staging/{uuid.uuid4().hex}"
        self._began_after = self._last_write()
        self._renames: list[tuple[str, str]] = []

    def draft(self, path: str) -> str:
        return f"{self._root}/{path}"

    def add(self, path: str) -> None:
        """Queue renames that append the staged partitions and part files to ``path``."""
        if not self._folder.exists(path):
            self._renames.append((self.draft(path), path))
            return
        for name in self._folder.names(self.draft(path)):
            if "=" in name or name.startswith("part-"):
                self.add(f"{path}/{name}")

    def replace(self, path: str) -> None:
        """Queue renames that archive ``path`` and move its staged version, if any, into place."""
        if self._folder.exists(path):
            self._renames.append(
                (path, f"{self._root}/replaced-{path.replace('/', '-')}")
            )
        if self._folder.exists(self.draft(path)):
            self._renames.append((self.draft(path), path))

    def put(self, path: str, content: bytes) -> None:
        self._folder.write(self.draft(path), content)
        self.replace(path)

    def publish(self, marker_path: str | None = None) -> None:
        """Execute the queued renames. ``marker_path`` is created only once all have completed."""
        if self._last_write() != self._began_after:
            raise FileExistsError(
                f"another job has written to {self._folder.location} meanwhile"
            )
        self.put(_LAST_WRITE, self._root.encode())
        renames = [*self._renames, (_PENDING, marker_path or self.draft("renames"))]
        self._folder.write(_PENDING, json.dumps(renames).encode())
        finish_pending_write(self._folder)

    def _last_write(self) -> bytes | None:
        return (
            self._folder.read(_LAST_WRITE) if self._folder.exists(_LAST_WRITE) else None
        )


def finish_pending_write(folder: Folder) -> None:
    if folder.exists(_PENDING):
        for source, target in json.loads(folder.read(_PENDING)):
            if folder.exists(source) and not folder.exists(target):
                folder.rename(source, target)
