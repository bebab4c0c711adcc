"""A file-based, append-only log for persisting small amounts of state between runs."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from ledgermart.runtime.files import Folder


class Journal:
    """A log of atomically written JSON entries, numbered consecutively from 1. Supports one writer at a time.

    The latest entry is found by binary search, so even years of entries cost only a few dozen file system calls.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def __contains__(self, number: int) -> bool:
        return self._folder.holds(f"{number:010d}.json")

    def __len__(self) -> int:
        upper_bound = 1
        while upper_bound in self:
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda number: number not in self,
            )
            - 1
        )

    def __getitem__(self, number: int) -> Any:
        return json.loads(self._folder.read_text(f"{number:010d}.json"))

    def latest(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        count = len(self)
        return self[count] if count else None

    def append(self, entry: Any) -> None:
        """Append an entry."""
        self._folder.publish_text(f"{len(self) + 1:010d}.json", json.dumps(entry))

    def update(self, entry: Any) -> None:
        """Append an entry unless it equals the latest one."""
        if self.latest() != entry:
            self.append(entry)
