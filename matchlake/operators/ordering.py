"""Ranking and window functions that avoid sorting a whole table or a hot (skewed) group in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    get,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from matchlake.functions.frames import repartition_for_compute
from matchlake.functions.numeric import null_to_zero
from matchlake.operators.skew import split_hot_groups
from matchlake.runtime import checkpoint_to_shared_dir

Order = Sequence[Column | str]

_GROUP = "_group"
_SLICE = "_slice"
_SERIAL = "_serial"
_CARRY = "_carry"

# Slices are hash-partitioned across tasks, so the load is only balanced if each task gets several.
_SLICES_PER_TASK = 16


def _sort_into_slices(df: DataFrame, order: Order) -> DataFrame:
    """Sort globally and tag each row with its partition id and a serial number that is consecutive per partition.

    Range partition bounds are sampled, so the result is checkpointed to keep the slices stable.
    """
    tags = {_SLICE: spark_partition_id(), _SERIAL: monotonically_increasing_id()}
    return checkpoint_to_shared_dir(df.orderBy(*order).withColumns(tags))


def _collect_slice_extents(slices: DataFrame) -> list[tuple[int, int, int]]:
    """Collect the id, first serial number and row count of each slice, sorted by id (one row per partition)."""
    return sorted(slices.groupBy(_SLICE).agg(F.min(_SERIAL), F.count("*")).collect())


def with_row_number(df: DataFrame, order: Order, name: str = "place") -> DataFrame:
    """Sort all rows and add a global row number starting at 1."""
    slices = _sort_into_slices(df, order)
    extents = _collect_slice_extents(slices)
    offsets = [0] * (extents[-1][0] + 1 if extents else 1)
    next_row_number = 1
    for slice_id, first_serial, size in extents:
        offsets[slice_id] = next_row_number - first_serial
        next_row_number += size
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), col(_SLICE))
    return slices.withColumn(name, col(_SERIAL) + offset).drop(_SLICE, _SERIAL)


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, name: str = "place"
) -> DataFrame:
    """Add a row number within each group, starting at 1."""
    return (
        order_groups(checkpoint_to_shared_dir(df), keys, order)
        .with_running_sum(name, lit(1))
        .to_frame()
    )


def top_n(df: DataFrame, order: Order, n: int, name: str = "place") -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).select(row_number.alias(name), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, name: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(name) <= n).withColumn(name, col(name).cast("bigint"))


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_per_slice(df: DataFrame, agg_expr: Column) -> DataFrame:
    return df.groupBy(_GROUP, _SLICE).agg(agg_expr.alias(_CARRY))


@dataclass(frozen=True)
class OrderedGroups:
    """Window calculations over ordered groups of any size; see ``order_groups``.

    A non-skewed group is a single window partition. A hot group is split into consecutive slices, each its own
    window partition, and a one-row aggregate per slice propagates the result across slice boundaries.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    keys: Sequence[str]
    order: Order

    def to_frame(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_GROUP, _SLICE, _SERIAL))
        )

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null ``value``, including the current row."""

        def apply_window(window: WindowSpec) -> Column:
            return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

        def compute_carry(hot: DataFrame) -> DataFrame:
            totals = _aggregate_per_slice(hot, F.sum(value))
            return totals.withColumn(
                _CARRY, F.sum(_CARRY).over(_preceding_slices_window())
            )

        return self._with(
            name, apply_window, compute_carry, col(name) + null_to_zero(_CARRY)
        )

    def with_last_known(self, name: str, value: Column) -> "OrderedGroups":
        """Add a forward-filled column holding the last non-null ``value`` up to and including the current row."""

        def apply_window(window: WindowSpec) -> Column:
            return last(value, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        def compute_carry(hot: DataFrame) -> DataFrame:
            latest = _aggregate_per_slice(
                hot, max_by(value, when(value.isNotNull(), col(_SERIAL)))
            )
            return latest.withColumn(
                _CARRY, last(_CARRY, ignorenulls=True).over(_preceding_slices_window())
            )

        return self._with(name, apply_window, compute_carry, coalesce(name, _CARRY))

    def with_preceding(self, name: str, value: Column, count: int) -> "OrderedGroups":
        """Add an array of a non-null ``value`` from the previous ``count`` rows, nearest first and null-padded."""
        return self._with_neighbours(name, value, count, direction=-1)

    def with_following(self, name: str, value: Column, count: int) -> "OrderedGroups":
        """Add an array of a non-null ``value`` from the next ``count`` rows, nearest first and null-padded."""
        return self._with_neighbours(name, value, count, direction=1)

    def _with_neighbours(
        self, name: str, value: Column, count: int, direction: int
    ) -> "OrderedGroups":
        if count < 1:
            raise ValueError(f"At least one neighbouring row is needed, not {count}.")

        def apply_window(window: WindowSpec) -> Column:
            return array(
                *(
                    lead(value, direction * offset).over(window)
                    for offset in range(1, count + 1)
                )
            )

        def compute_carry(hot: DataFrame) -> DataFrame:
            boundary_rows = top_n_per_group(
                hot, [_GROUP, _SLICE], [col(_SERIAL) * direction], count, "_depth"
            )
            boundary_values = sort_array(
                collect_list(struct("_depth", value.alias("value")))
            )["value"]
            # Slices are never empty, so the next `count` slices contain all the required rows.
            adjacent_window = (
                Window.partitionBy(_GROUP)
                .orderBy(col(_SLICE) * direction)
                .rowsBetween(1, count)
            )
            boundaries = _aggregate_per_slice(boundary_rows, boundary_values)
            return boundaries.withColumn(
                _CARRY, flatten(collect_list(_CARRY).over(adjacent_window))
            )

        padded_values = concat(
            array_compact(name), _CARRY, array_repeat(lit(None), count)
        )
        return self._with(
            name, apply_window, compute_carry, F.slice(padded_values, 1, count)
        )

    def _with(
        self,
        name: str,
        apply_window: Callable[[WindowSpec], Column],
        compute_carry: Callable[[DataFrame], DataFrame],
        merge_expr: Column,
    ) -> "OrderedGroups":
        ordinary = self.ordinary.withColumn(
            name, apply_window(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        slice_expr = apply_window(Window.partitionBy(_GROUP, _SLICE).orderBy(_SERIAL))
        partial_results = repartition_for_compute(self.hot, _GROUP, _SLICE).withColumn(
            name, slice_expr
        )
        merged = partial_results.join(
            compute_carry(self.hot), [_GROUP, _SLICE]
        ).withColumn(name, merge_expr)
        return replace(self, ordinary=ordinary, hot=merged.drop(_CARRY))


def order_groups(
    df: DataFrame, keys: Sequence[str], order: Order, sized_by: DataFrame | None = None
) -> OrderedGroups:
    """Prepare groups for skew-aware window calculations. ``order`` must have no ties within a group."""
    ordinary, hot = split_hot_groups(df, keys, sized_by)
    if hot is None:
        return OrderedGroups(ordinary, None, keys, order)
    slices = _sort_into_slices(hot, [*keys, *order])
    rows_per_slice = (
        max((size for _, _, size in _collect_slice_extents(slices)), default=0)
        // _SLICES_PER_TASK
        + 2
    )
    # A struct is never null, so it is a safe join key that lets the join reuse the window's partitioning.
    subslices = slices.withColumns(
        {_GROUP: struct(*keys), _SLICE: expr(f"{_SERIAL} div {rows_per_slice}")}
    )
    return OrderedGroups(ordinary, subslices, keys, order)
