"""A crash-safe manifest that tracks a table's committed files."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tripmill import storage


@dataclass(frozen=True)
class Manifest:
    """A versioned JSON value, written alternately to two files in `folder`.

    A write never modifies the current version's file, so an interrupted write leaves it intact.
    """

    spark: SparkSession
    folder: str

    def read(self, default: Any = None) -> Any:
        """Return the latest committed value, or `default` if there is none."""
        return self._current().get("value", default)

    def publish(self, value: Any) -> None:
        """Commit `value` as the next version."""
        version = self._current()["version"] + 1
        payload = json.dumps({"value": value, "version": version})
        storage.write_text(self.spark, self._file(version), payload)

    def _current(self) -> dict:
        return max(map(self._load, (0, 1)), key=lambda document: document["version"])

    def _load(self, slot: int) -> dict:
        path = self._file(slot)
        text = (
            storage.read_text(self.spark, path)
            if storage.exists(self.spark, path)
            else ""
        )
        try:
            return json.loads(text)
        except ValueError:
            return {"version": 0}

    def _file(self, version: int) -> str:
        return f"{self.folder}/_manifest-{version % 2}.json"
