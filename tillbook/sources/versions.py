"""Versioned output folders with atomic commits.

Overwriting a folder in place loses data if the job fails midway, and is not possible while the job is
still reading from it. Each write therefore goes to a new subfolder and is committed by a small numbered
manifest. Nothing is ever deleted; `VersionedFolder.superseded` lists what a retention job can remove.
"""

import json
import uuid
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillbook.sources.files import SharedPath


@dataclass(frozen=True)
class VersionedFolder:
    """The committed versions of an output folder, numbered from 1. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def latest(self) -> int:
        """Return the latest version number, or 0 if none. Uses exponential search to avoid listing all versions."""
        upper_bound = 1
        while self._note_file(upper_bound).exists():
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            lo=upper_bound // 2,
            key=lambda n: not self._note_file(n).exists(),
        )

    def note(self, version: int) -> dict:
        """Read the manifest for `version`: its data subfolders under "parts", plus the writer's metadata."""
        return (
            json.loads(self._note_file(version).read_text())
            if version
            else {"parts": []}
        )

    def current(self) -> dict:
        return self.note(self.latest())

    def new_part(self) -> str:
        """Generate a unique subfolder name for a write attempt."""
        return f"data-{uuid.uuid4().hex[:12]}"

    def publish(
        self, version: int, parts: Sequence[str], folded: Sequence[str] = (), **metadata
    ) -> None:
        """Commit `parts` as `version`. `folded` lists the subfolders that were compacted to produce them."""
        self._note_file(version).create_text(
            json.dumps({"parts": list(parts), "folded": list(folded), **metadata})
        )

    def superseded(self) -> list[str]:
        """Return the paths of committed subfolders that the current version no longer references."""
        manifests = [self.note(version) for version in range(self.latest() + 1)]
        committed_parts = {
            part
            for manifest in manifests[1:]
            for part in manifest["parts"] + manifest["folded"]
        }
        return [
            f"{self.path}/{part}"
            for part in sorted(committed_parts - set(manifests[-1]["parts"]))
        ]

    def _note_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_versions/{version:08d}.json")
