"""The log of warehouse passes: which steps of a pass are finished, and what its checks found.

Each pass has a folder, named after its run time, with one small file for each
finished step.  A pass that was stopped goes on from its first unfinished step
when it is started again with the same run time.
"""

from __future__ import annotations

import json
from datetime import datetime

from tallystar.storage import Warehouse

_NAME = "%Y%m%dT%H%M%S.%f"


class PassLog:
    """The finished steps of one pass."""

    def __init__(self, wh: Warehouse, run_ts: datetime):
        self.fs, self.root = wh.fs, f"{wh.root}/_passes"
        self.folder = f"{self.root}/{run_ts.strftime(_NAME)}"

    def begin(self) -> int:
        """Note a new attempt; returns its number, from 1."""
        number = 1 + sum(name.startswith("attempt-") for name in self.fs.list_names(self.folder))
        self.fs.write_text(f"{self.folder}/attempt-{number:06d}", "")
        return number

    def read(self, step: str) -> dict | None:
        """What a finished step has recorded, or None."""
        text = self.fs.read_text(f"{self.folder}/{step}.json")
        return None if text is None else json.loads(text)

    def finish(self, step: str, record: dict) -> dict:
        self.fs.write_text(f"{self.folder}/{step}.json", json.dumps(record))
        return record

    def passes(self, step: str) -> list[tuple[datetime, dict]]:
        """Run time and record of every pass that has finished a step, in order of run time."""
        found = []
        for name in self.fs.list_names(self.root):
            text = self.fs.read_text(f"{self.root}/{name}/{step}.json")
            if text is not None:
                found.append((datetime.strptime(name, _NAME), json.loads(text)))
        return found
