"""Table versioning for atomic overwrites: write a new version, then publish it."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

from playmart.storage import ManagedFolders, StoragePath

_PUBLISH_MARKER_FILE = "_published.json"


@dataclass(frozen=True)
class Version:
    """A published data folder and its metadata."""

    folder: StoragePath
    notes: dict[str, Any]


class VersionStore:
    """Manage numbered version folders under ``root``. Supports one writer at a time.

    A version becomes visible only once its marker file exists, so readers never see a partial write
    and a job can read the current version while writing the next.
    """

    def __init__(self, root: StoragePath) -> None:
        self._root = root
        self._own = ManagedFolders()

    def newest_first(self) -> Iterator[Version]:
        for name in reversed(self._names()):
            marker = self._root / name / _PUBLISH_MARKER_FILE
            if marker.exists():
                yield Version(self._root / name, json.loads(marker.read_text()))

    def current(self) -> Version | None:
        return next(self.newest_first(), None)

    def start(self) -> StoragePath:
        """Create the folder for the next version."""
        max_version = max(map(int, self._names()), default=0)
        return self._own.make(self._root / f"{max_version + 1:010d}")

    def publish(self, folder: StoragePath, **notes: Any) -> None:
        if not (folder / _PUBLISH_MARKER_FILE).exists():
            (folder / _PUBLISH_MARKER_FILE).write_text(json.dumps(notes, indent=2))

    def superseded(self) -> list[StoragePath]:
        """List the folders older than the current version, whether published or not."""
        current = self.current()
        folders = [self._root / name for name in self._names()]
        return (
            [folder for folder in folders if folder.uri < current.folder.uri]
            if current
            else []
        )

    def free_superseded(self, keep: int) -> None:
        """Delete superseded folders created by this instance, retaining the latest ``keep`` published ones."""
        retained_uris = [
            version.folder.uri for version in islice(self.newest_first(), keep + 1)
        ]
        self._own.free(
            lambda folder: bool(retained_uris)
            and folder.uri < retained_uris[0]
            and folder.uri not in retained_uris
        )

    def _names(self) -> list[str]:
        return [name for name in self._root.names() if name.isdigit()]
