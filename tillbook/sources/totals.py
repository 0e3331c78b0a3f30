"""A merge-on-read table of per-key totals, where an update's cost is proportional to its size.

Updates are appended as partial aggregates and merged by key on read. Once appended rows outnumber
merged rows, the table is compacted, which keeps read and write amplification bounded.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.warehouse import Warehouse

_APPENDED, _MERGED = 0, 1


@dataclass(frozen=True)
class TotalsTable:
    """A table of partial aggregates, reduced by ``merge`` to one row per key (same columns)."""

    table: PartitionedTable
    merge: Callable[[DataFrame], DataFrame]

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> "TotalsTable":
        return cls(warehouse.table(name, f"{schema}, layer int", "layer"), merge)

    def read(self) -> DataFrame:
        """Return the merged totals, one row per key."""
        return self.merge(self.table.read())

    def add(self, df: DataFrame, change_id: str) -> None:
        """Add ``df`` to the totals, at most once per ``change_id``."""
        layer = _APPENDED if self.table.partitions() else _MERGED
        self.table.append(self.merge(df).withColumn("layer", F.lit(layer)), change_id)
        if layer == _APPENDED and self._row_count(_APPENDED) > self._row_count(_MERGED):
            compacted_df = self.read().withColumn("layer", F.lit(_MERGED))
            self.table.rewrite(compacted_df, [_APPENDED, _MERGED])

    def _row_count(self, layer: int) -> int:
        return self.table.read([layer]).count()
