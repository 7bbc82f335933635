"""A merge-on-read table with one row per key that ingests batches without a full rewrite.

Each batch is stored as a separate part, and parts are merged at read time. At ``MAX_PARTS``, the
newest parts are compacted, along with any older part that is not much larger than their combined
size. Each row is therefore rewritten a logarithmic number of times.

Parts are listed in the snapshot metadata, so a part is visible only once it is fully written. The
folder of a compacted part is reused after a one-batch grace period that lets readers finish.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doorstep.sources import snapshots, stores

MAX_PARTS = 8


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table at ``path``. ``merge`` returns one row per key, keeping ``schema``."""

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed batch."""
        return self.merge(self._rows_of(self._notes()["parts"]))

    def batches(self) -> int:
        """Return the number of committed batches."""
        return self._notes()["batches"]

    def add(self, rows: DataFrame) -> None:
        """Commit a batch atomically. An interrupted write leaves the table unchanged."""
        metadata = self._notes()
        active_slots = [part["slot"] for part in metadata["parts"]]
        slot = next(
            slot for slot in count() if slot not in active_slots + metadata["retired"]
        )
        retained_parts, parts_to_compact = _split_parts_for_compaction(
            metadata["parts"]
        )

        observation = Observation()
        merged_df = self.merge(self._rows_of(parts_to_compact).unionByName(rows))
        observed_df = merged_df.observe(observation, F.count("*").alias("rows"))
        stores.overwrite_table(observed_df, self._folder(slot))
        snapshots.publish_metadata(
            self.spark,
            self.path,
            parts=[*retained_parts, {"slot": slot, **observation.get}],
            retired=[part["slot"] for part in parts_to_compact],
            batches=metadata["batches"] + 1,
        )

    def _notes(self) -> dict:
        defaults = {"parts": [], "retired": [], "batches": 0}
        return defaults | snapshots.get_current_metadata(self.spark, self.path)

    def _rows_of(self, parts: list[dict]) -> DataFrame:
        folders = [self._folder(part["slot"]) for part in parts]
        return stores.read_files(self.spark, folders, self.schema)

    def _folder(self, slot: int) -> str:
        return f"{self.path}/parts/{slot}"


def _split_parts_for_compaction(parts: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return the parts to retain and the parts to compact."""
    if len(parts) < MAX_PARTS:
        return parts, []
    start = len(parts) - 2
    while start and parts[start - 1]["rows"] <= 2 * sum(
        part["rows"] for part in parts[start:]
    ):
        start -= 1
    return parts[:start], parts[start:]
