"""A write-ahead journal stored next to a table, used to recover writes after a restart."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from shoptrail.storage.files import JsonStateStore

# A job only ever retries its latest load, so older load IDs can be evicted.
REMEMBERED_LOADS = 256


@dataclass(frozen=True)
class PartitionRewrite:
    """A staged rewrite: the staging path of the new data, and the partitions it leaves empty."""

    load_id: str
    staged: str
    emptied: list[str]


class Journal:
    """Tracks started appends, applied rewrites and the pending rewrite, if any."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self.path = f"{table_path}.journal"
        self._note = JsonStateStore(spark, self.path, "writes")

    def begin_append(self, load_id: str) -> bool:
        """Record the start of an append, and return whether this is the load's first attempt."""
        state = self._note.read()
        if load_id in state.get("appending", ()):
            return False
        self._note.write(_record_load_id(state, "appending", load_id))
        return True

    def announce(self, rewrite: PartitionRewrite) -> None:
        """Record a rewrite as pending. Its rows must already be fully staged."""
        self._note.write(self._note.read() | {"pending": asdict(rewrite)})

    def pending(self) -> PartitionRewrite | None:
        fields = self._note.read().get("pending")
        return fields and PartitionRewrite(**fields)

    def complete(self, rewrite: PartitionRewrite) -> None:
        state = self._note.read() | {"pending": None}
        self._note.write(_record_load_id(state, "applied", rewrite.load_id))

    def has_applied(self, load_id: str) -> bool:
        return load_id in self._note.read().get("applied", ())


def _record_load_id(state: dict, status: str, load_id: str) -> dict:
    return state | {status: [*state.get(status, ()), load_id][-REMEMBERED_LOADS:]}
