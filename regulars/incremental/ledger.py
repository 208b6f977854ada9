"""Exactly-once ingestion of feed records, including late and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.sources.batch_table import BatchTable
from regulars.sources.storage import Scratch

_BLOCK_BITS = 10


class Ledger(BatchTable):
    """An append-only table, deduplicated by the record id in its first column.

    It also serves as a write-ahead log. A derived table commits with the ledger's batch numbers and reads
    `written_after` its own last batch, so a failure between the two commits loses no records. Batch 0 is
    reserved for a derived table's initial load. `cluster_by` names a non-null column to use as the lookup key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        cluster_by: str | None = None,
    ):
        super().__init__(spark, path, schema, cluster_by=cluster_by)
        self._id = self.schema.names[0]

    def add(self, records: DataFrame, batch: int | None = None) -> int:
        """Append records that are not already in the ledger and return the batch number."""
        last_batch = self.last_batch
        batch = max(last_batch, 0) + 1 if batch is None else batch
        with Scratch(self.spark) as scratch:
            new_records = records.select(*self.schema.names).dropDuplicates([self._id])
            if 0 <= last_batch < batch:
                new_records = new_records.join(
                    self._ids_near(records, scratch), self._id, "left_anti"
                )
            self.commit(new_records.sortWithinPartitions(self._id), batch)
        return batch

    def _ids_near(self, records: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the stored ids that could match the incoming records.

        Ids increase over time, so a range filter lets the scan skip most files. A single very old redelivery would
        widen that range, so ids are also semi-joined by block to avoid shuffling the rest of the history.
        """
        block = F.shiftright(self._id, _BLOCK_BITS)
        blocks, id_range = scratch.store_measured(
            records.groupBy(block.alias("block")).agg(
                F.min(self._id).alias("low"), F.max(self._id).alias("high")
            ),
            low=F.min("low"),
            high=F.max("high"),
        )
        ids_in_range = (
            self.near(records)
            .select(self._id)
            .filter(F.col(self._id).between(id_range["low"], id_range["high"]))
        )
        return ids_in_range.join(blocks, block == F.col("block"), "left_semi")
