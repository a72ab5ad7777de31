"""Named multi-table commits that are idempotent and roll forward after an interruption."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from dataclasses import asdict
from threading import Lock
from typing import Any

from playmart.warehouse.store import PendingWrite, Warehouse

# Streams in one application share the log and must not apply the same commit concurrently.
_COMMIT_LOCK = Lock()


class CommitLog:
    """A write-ahead log: each commit is recorded as open, then applied, then marked as done.

    No table changes until the commit is recorded. After that, any caller can apply the remaining writes.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._open = warehouse.root / "_commits" / "open"
        self._done = warehouse.root / "_commits" / "done"

    def commit(
        self, name: str, pending_writes: Iterable[PendingWrite] = (), **metadata: Any
    ) -> None:
        """Commit pending writes in order, unless a commit with this name has already completed."""
        if self.notes(name) is None:
            record = {
                "name": name,
                "changes": list(map(asdict, pending_writes)),
                "notes": metadata,
            }
            (self._open / _get_commit_file_name(name)).write_text(json.dumps(record))
            self.finish()

    def finish(self) -> None:
        """Apply all open commits and mark them as done."""
        with _COMMIT_LOCK:
            for file_name in [
                name for name in self._open.names() if name.endswith(".json")
            ]:
                for change in json.loads((self._open / file_name).read_text())[
                    "changes"
                ]:
                    self._warehouse.commit(PendingWrite(**change))
                self._done.make_folder()
                (self._open / file_name).move_to(self._done / file_name)

    def notes(self, name: str) -> dict[str, Any] | None:
        """Return the named commit's metadata, or ``None`` if it has not completed."""
        record_path = self._done / _get_commit_file_name(name)
        return (
            json.loads(record_path.read_text())["notes"]
            if record_path.exists()
            else None
        )


def _get_commit_file_name(name: str) -> str:
    return f"{hashlib.sha256(name.encode()).hexdigest()}.json"
