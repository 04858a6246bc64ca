"""The warehouse's audit log: one small JSON file per load or nightly run."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from nightmart.sources.locations import Location


class Journal:
    """An append-only log of numbered entries that can be queried as a table."""

    def __init__(self, folder: Location, schema: str):
        self.folder = folder
        self.schema = schema

    def record(self, entry: dict) -> None:
        """Append ``entry`` unless it duplicates the latest one, as happens on a rerun."""
        payload = json.dumps(entry, default=str)
        entries = self.folder.children()
        if entries and entries[-1].read_text() == payload:
            return
        with self.folder.draft() as temp_file:
            temp_file.write_text(payload)
            temp_file.move_to(self.folder / f"{len(entries) + 1:09d}.json")

    def latest(self) -> dict | None:
        entries = self.folder.children()
        return json.loads(entries[-1].read_text()) if entries else None

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).json(
            self.folder.make_folder().uri
        )
