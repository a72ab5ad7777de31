"""Persistent progress tracking for resumable loads."""

from __future__ import annotations

import hashlib

from playmart.operators.sizes import estimate_size_bytes
from playmart.sources.inputs import Staged
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import TARGET_TABLES, Table
from playmart.warehouse.versions import VersionStore


class LoadJournal:
    """Tracks the completed steps of load ``load_id``, with the run number and resulting table state of each."""

    def __init__(self, warehouse: Warehouse, load_id: str) -> None:
        self._warehouse = warehouse
        self._entries = VersionStore(warehouse.root / "_journal" / load_id)

    def start_run(self, staged: Staged) -> int:
        """Record a new run and return its 1-based number. Discard completed steps if the staged files changed."""
        last_entry = self._last()
        fingerprint = _fingerprint_input_files(staged)
        steps = last_entry["steps"] if last_entry["source"] == fingerprint else {}
        self._entries.publish(
            self._entries.start(),
            run=last_entry["run"] + 1,
            source=fingerprint,
            steps=steps,
        )
        return last_entry["run"] + 1

    def record(self, table: Table, run: int) -> None:
        entry = self._last()
        entry["steps"][table.name] = {"run": run, "state": self._warehouse.state(table)}
        self._entries.publish(self._entries.start(), **entry)

    def finished(self) -> dict[str, int]:
        """Map each table name to the run that completed it, omitting tables modified since."""
        steps = self._last()["steps"]
        recorded = [
            (table, steps[table.name]) for table in TARGET_TABLES if table.name in steps
        ]
        return {
            table.name: step["run"]
            for table, step in recorded
            if step["state"] == self._warehouse.state(table)
        }

    def _last(self) -> dict:
        latest_version = self._entries.current()
        return {
            "run": 0,
            "source": None,
            "steps": {},
            **(latest_version.notes if latest_version else {}),
        }


def _fingerprint_input_files(staged: Staged) -> str:
    manifest = [
        (sorted(df.inputFiles()), estimate_size_bytes(df))
        for df in (staged.events, staged.songs)
    ]
    return hashlib.sha256(repr(manifest).encode()).hexdigest()
