"""Shuffle records, packed into array columns, to groups that fit in memory.

Shuffling one row per mapper and group is far cheaper than one per record, but only while a mapper
has many records for each group, and the numbers of mappers and groups both grow with the corpus.
Beyond ``MAX_FAN_OUT`` groups, records are therefore shuffled in stages, as in a radix sort: each
stage resolves one more digit of the destination. Three stages reach a billion groups. There are as
many intermediate groups (relays) as final groups, so a relay is no larger than a final group, and
the final groups receive the same records regardless of the number of stages.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from goingconcern.llm.arrays import mix64, find_runs, stable_argsort
from goingconcern.session import get_parallelism

MAX_FAN_OUT = 1024


def choose_group_count(spark: SparkSession, size: int, group_size: int) -> int:
    """Return a group count that caps the average size at ``group_size`` and uses every core."""
    return max(2 * spark.sparkContext.defaultParallelism, math.ceil(size / group_size))


@dataclass(frozen=True)
class Exchange:
    """A plan for shuffling records into about ``groups`` groups, as the arrays in ``fields``.

    Each stage resolves a record's destination to within that stage's stride. The last stride is 1.
    """

    groups: int
    fields: str
    strides: tuple[int, ...]

    @classmethod
    def to(cls, num_groups: int, fields: str) -> "Exchange":
        """Create the exchange with the fewest stages, all with about the same fan-out."""
        num_stages = 1
        while MAX_FAN_OUT**num_stages < num_groups:
            num_stages += 1
        fan_out = min(math.ceil(num_groups ** (1 / num_stages)), MAX_FAN_OUT)
        return cls(
            num_groups, fields, tuple(fan_out**i for i in reversed(range(num_stages)))
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the batches that ``pack`` returns."""
        return self._schema(self.strides[0])

    def pack(
        self, group_ids: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Pack one mapper's records for shuffling to ``group_ids``.

        Routing depends on the contents of the whole batch, so a retried task must produce the same
        batches.
        """
        return self._hop(group_ids, mix64(group_ids).sum(), self.strides[0], columns)

    def relayed(self, packed: DataFrame) -> DataFrame:
        """Run all stages but the last, so each packed row holds only records of its ``group``."""
        for stride in self.strides[1:]:
            packed = self._relay(packed, stride)
        return packed

    def grouped(self, packed: DataFrame) -> GroupedData:
        """Group packed rows by their final group. Group IDs must be numbered from 0."""
        return self._dealt(self.relayed(packed))

    def placed(self, rows: DataFrame) -> DataFrame:
        """Assign groups to partitions round-robin, avoiding the skew of hash partitioning."""
        num_partitions = min(self.groups, 4 * get_parallelism(rows.sparkSession))
        keyed = rows.withColumn("group", F.col("group").cast("int"))
        return keyed.repartitionById(num_partitions, "group")

    def _dealt(self, packed: DataFrame) -> GroupedData:
        return self.placed(packed).groupBy("group")

    def _relay(self, packed: DataFrame, stride: int) -> DataFrame:
        def repack(rows: pa.Table) -> pa.Table:
            names = rows.drop_columns("group").column_names
            columns = {
                name: pc.list_flatten(rows[name]).combine_chunks() for name in names
            }
            targets = columns.pop("target").to_numpy()
            return pa.table(
                self._hop(targets, rows["group"][0].as_py(), stride, columns)
            )

        return self._dealt(packed).applyInArrow(repack, self._schema(stride))

    def _hop(
        self, targets: np.ndarray, salt: int, stride: int, columns: dict
    ) -> pa.RecordBatch:
        """Pack records for one stage. ``salt`` selects one of each target's ``stride`` relays."""
        if stride == 1:
            return _pack_by_group(targets, columns)
        relay_ids = mix64(targets) % self.groups // stride * stride + salt % stride
        return _pack_by_group(relay_ids, {**columns, "target": targets})

    def _schema(self, stride: int) -> str:
        return f"group long, {self.fields}" + (
            ", target array<long>" if stride > 1 else ""
        )


def _pack_by_group(group_ids: np.ndarray, columns: dict) -> pa.RecordBatch:
    order = stable_argsort(group_ids)
    starts, _ = find_runs(group_ids[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values.take(order))
        for name, values in columns.items()
    }
    return pa.record_batch({"group": group_ids[order[starts]], **arrays})
