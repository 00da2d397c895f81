"""Window aggregates over ordered groups that may be too large for one task.

A window partitioned by company, model or feature sends each whole group to one task. Here a large
group is first range-partitioned into *slices* of consecutive rows. The window runs per slice, and
its result is merged with the carry-over from earlier slices, taken from a small table of partial
aggregates. Results are exact regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from goingconcern.functions.barrier import with_pushdown_barrier
from goingconcern.session import checkpoint, get_parallelism

# Slices vary in size, so each task gets many of them to balance the load.
SLICES_PER_TASK = 16

# Inputs up to this size are cheap for one task, even if all rows are in one group.
MAX_UNSLICED_ROWS = 50_000


@dataclass(frozen=True)
class WindowAggregate:
    """A decomposable aggregate: ``fold`` computes partial results and ``combine`` merges them."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    order_matters: bool = False
    whole_group: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Aggregate ``value`` over the window's preceding rows, or all rows if ``whole_group``."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def per_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate expression for one slice."""
        if self.order_matters:
            return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))
        return self.fold(self.value)


def preceding_sum(value: Column) -> WindowAggregate:
    """Return the sum over the group's preceding rows, or 0 for its first row."""
    return WindowAggregate(
        value, F.sum, lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local)
    )


def preceding_min(value: Column) -> WindowAggregate:
    """Return the minimum over the group's preceding rows."""
    return WindowAggregate(value, F.min, F.least)


def preceding_max(value: Column) -> WindowAggregate:
    """Return the maximum over the group's preceding rows."""
    return WindowAggregate(value, F.max, F.greatest)


def previous_value(value: Column) -> WindowAggregate:
    """Return the last non-null value in the group's preceding rows."""
    return WindowAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda carry, local: F.coalesce(local, carry),
        order_matters=True,
    )


def group_sum(value: Column) -> WindowAggregate:
    """Return the sum over all rows of the group."""
    return WindowAggregate(value, F.sum, F.coalesce, whole_group=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Checkpoint the rows and range-partition large groups into slices.

        Boundaries come from a bounded, hash-based sample of rows, so each group gets boundaries in
        proportion to its size, whatever its distribution. ``_slice`` is null in groups with none.
        """
        rows = checkpoint(rows)
        row_count = rows.count()
        if row_count <= MAX_UNSLICED_ROWS:
            return cls(
                rows.withColumn("_slice", F.lit(None).cast("int")), keys, order, False
            )

        max_boundaries = SLICES_PER_TASK * get_parallelism(rows.sparkSession)
        uniform_hash = F.xxhash64(*keys, *order) / 2.0**64 + 0.5
        # The limit caps the broadcast size. It only drops boundaries; every row still gets a slice.
        boundaries_df = (
            rows.filter(uniform_hash < 2 * max_boundaries / row_count)
            .select(*keys, *order)
            .orderBy(uniform_hash, *keys, *order)
            .limit(max_boundaries)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        )
        joined_df = rows.join(F.broadcast(boundaries_df), list(keys), "left")
        return cls(
            with_range_bucket(joined_df, order, max_boundaries), keys, order, True
        )

    def with_rows(self, rows: DataFrame) -> "OrderedGroups":
        """Reuse these slices for a derived DataFrame, so that window aggregates can be chained."""
        return replace(self, rows=rows)

    def measure(self, **aggs: WindowAggregate) -> DataFrame:
        """Add one column for each named window aggregate."""
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        windowed_df = self.rows.withColumns(
            {name: agg.over(agg.value, slice_window) for name, agg in aggs.items()}
        )
        carry = {name: F.lit(None) for name in aggs}
        if self.is_sliced:
            carry_df = F.broadcast(self._carried(aggs))
            windowed_df = windowed_df.join(carry_df, [*self.keys, "_slice"], "left")
            carry = {name: F.col(f"_carried.{name}") for name in aggs}
        combined = {
            name: agg.combine(carry[name], F.col(name)) for name, agg in aggs.items()
        }
        return windowed_df.withColumns(combined).drop("_carried")

    def _carried(self, aggs: dict[str, WindowAggregate]) -> DataFrame:
        """Compute each slice's carry-over from other slices; at most two rows per boundary."""
        sort_key = F.struct(*self.order)
        partials_df = (
            self.rows.filter(F.isnotnull("_slice"))
            .groupBy(*self.keys, "_slice")
            .agg(*(agg.per_slice(sort_key).alias(name) for name, agg in aggs.items()))
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry = (
            agg.over(F.col(name), group_window).alias(name)
            for name, agg in aggs.items()
        )
        return partials_df.select(
            *self.keys, "_slice", F.struct(*carry).alias("_carried")
        )


def with_range_bucket(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace ``_cuts`` with ``_slice``, the number of boundaries at or before the row.

    The count is found by binary search over the sorted boundaries.
    """
    rows = rows.withColumn("_slice", F.when(F.isnotnull("_cuts"), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"_slice + {1 << bit}"
        is_at_or_after = f"get(_cuts, {candidate} - 1) <= struct({', '.join(order)})"
        rows = rows.withColumn(
            "_slice", F.expr(f"if({is_at_or_after}, {candidate}, _slice)")
        )
    return rows.drop("_cuts").withColumn(
        "_slice", with_pushdown_barrier(F.col("_slice"))
    )
