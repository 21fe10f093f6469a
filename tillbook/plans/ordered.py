"""Skew-safe running aggregates, lag and lead over ordered groups of any size.

A window function processes each group in one task, so a customer with a third of all orders would
cause a straggler. `OrderedGroups` splits such skewed groups into contiguous slices instead:

1. Sample the rows to find the groups too large for one task and choose their slice boundaries.
2. Assign the slices to tasks round-robin and evaluate the window per slice. This is the only
   shuffle of the full dataset.
3. Reuse that shuffle's output to aggregate each slice of a split group into one row. A window
   over these summaries computes the carry-over from the other slices, which is joined back.

The boundaries do not affect the result; sampling only affects task balance. There are at most a
few slices per shuffle partition for any input, so boundaries and carry-overs can be broadcast.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize, materialize_with_metrics

MIN_SLICE_ROWS_SETTING = "spark.tillbook.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "20000"
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class Scan(ABC):
    """Base class for window functions that can be evaluated per slice of an ordered group."""

    value: Column

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Compute the partial result from the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the state that other slices need."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the other slices' summaries."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result with `carry`, which is null if there is no carry-over."""


class RunningSum(Scan):
    """Cumulative sum including the current row; null until the first non-null value."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial + carry, partial, carry)


class RunningMax(Scan):
    """Cumulative maximum including the current row; null until the first non-null value."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.max(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.max(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.greatest(partial, carry)


class Lag(Scan):
    """The previous row's value; null for the first row of a group.

    The input value must be non-null. Wrap a nullable column in a struct.
    """

    def within(self, row_window: WindowSpec) -> Column:
        return F.lag(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lag(summary).over(slice_window)

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)


class Lead(Scan):
    """The next row's value; null for the last row of a group. Like `Lag`, needs non-null input."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.lead(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lead(summary).over(slice_window)

    def combine(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows that support skew-safe scans. Create with `OrderedGroups.of`."""

    _rows: DataFrame
    _by: tuple[str, ...]
    _order: tuple[str, ...]
    _cuts: "_Cuts | None"
    _is_dealt: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group `df` by `keys`, ordered by `order_by` ascending with nulls first.

        Ties in `order_by` are scanned in arbitrary order. The input is sampled eagerly and read
        again later; use `stored` if it is expensive to compute. All columns are shuffled, so
        select only the required ones first.
        """
        boundaries = _Cuts.sample(df, keys, order_by)
        if boundaries and boundaries.fall_on_ties:
            # Tied rows exceed one slice. Materialize a tiebreaker so that they can be split.
            df = materialize(df.withColumn("_tie_no", F.monotonically_increasing_id()))
            order_by = [*order_by, "_tie_no"]
            boundaries = _Cuts.sample(df, keys, order_by)
        sliced_df = boundaries.number_slices(df, keys, order_by) if boundaries else df
        return cls(sliced_df, tuple(keys), tuple(order_by), boundaries)

    @classmethod
    def stored(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Like `of`, but materialize `df` first and skip sampling if it fits in one slice."""
        df, row_count = _materialize_and_count(df)
        if row_count <= _get_min_slice_rows(df.sparkSession):
            return cls(df, tuple(keys), tuple(order_by), None)
        return cls.of(df, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with their scan results, excluding internal columns."""
        return self._rows.drop("_slice", "_task", "_is_cut", "_tie_no")

    def opened_by(self, initial_df: DataFrame) -> "OrderedGroups":
        """Prepend an initial row to each group, such as an opening balance.

        `initial_df` must omit the sort columns, which must be non-null in all other rows.
        """
        if self._cuts:
            initial_df = self._cuts.in_first_slice(initial_df, self._by).drop("_cuts")
        return replace(
            self, _rows=self._rows.unionByName(initial_df, allowMissingColumns=True)
        )

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan. Subsequent scans may reference these columns."""
        if not self._cuts:
            return replace(self, _rows=self._within(self._rows, self._by, scans))

        partitioned_df = (
            self._rows if self._is_dealt else _repartition_slices(self._rows, self._by)
        )
        df = self._within(partitioned_df, [*self._by, "_slice", "_task"], scans)
        carry_cols = {name: f"_carried_{name}" for name in scans}
        carry_df = F.broadcast(
            self._carried(partitioned_df, scans).withColumnsRenamed(carry_cols)
        )
        combined_cols = {
            name: scan.combine(F.col(name), F.col(carry_cols[name]))
            for name, scan in scans.items()
        }
        df = join_groups(df, carry_df, [*self._by, "_slice"]).withColumns(combined_cols)
        return replace(self, _rows=df.drop(*carry_cols.values()), _is_dealt=True)

    def _within(
        self, df: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        """Evaluate the scans over a window partitioned by `keys`."""
        row_window = Window.partitionBy(*keys).orderBy(*self._order)
        return df.withColumns(
            {name: scan.within(row_window) for name, scan in scans.items()}
        )

    def _carried(self, partitioned_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per slice of each split group, with the carry-over for each scan."""
        sort_key = F.struct(*self._order)
        summary_df = (
            partitioned_df.filter("_is_cut")
            .groupBy(*self._by, "_slice", "_task")
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
            .drop("_task")
        )
        slice_window = Window.partitionBy(*self._by).orderBy("_slice")
        return summary_df.withColumns(
            {
                name: scan.carried(F.col(name), slice_window)
                for name, scan in scans.items()
            }
        )


@dataclass(frozen=True)
class _Cuts:
    """Sorted boundaries at which new slices start, for each group too large for one task."""

    per_group: DataFrame
    most_per_group: int
    fall_on_ties: bool

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "_Cuts | None":
        """Sample `df` to choose slice boundaries. Return None if no group needs splitting."""
        min_slice_rows = _get_min_slice_rows(df.sparkSession)
        stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
        sampled_keys_df = df.select(*keys, *order_by).sample(
            stride / min_slice_rows, seed=0
        )
        # Rebalance only the sampled rows into a few files, preserving the input scan's parallelism.
        sample_df, sample_count = _materialize_and_count(
            sampled_keys_df.hint("rebalance")
        )
        if sample_count <= stride:
            return None

        # Downsample so that large inputs produce larger slices rather than more slices.
        max_samples = (
            stride * _SLICES_PER_PARTITION * _get_shuffle_partitions(df.sparkSession)
        )
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        boundaries_df, metrics = materialize_with_metrics(
            sample_df.sample(min(1.0, max_samples / sample_count), seed=1)
            .withColumn("_place", row_number)
            .filter(F.col("_place") % stride == 0)
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_set(F.struct(*order_by))).alias("_cuts"),
                F.count("*").alias("_wanted"),
            ),
            most=F.max(F.size("_cuts")),
            repeated=F.bool_or(F.size("_cuts") < F.col("_wanted")),
        )
        if not metrics["most"]:
            return None
        return cls(boundaries_df.drop("_wanted"), metrics["most"], metrics["repeated"])

    def in_first_slice(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the group's boundaries (`_cuts`) and split flag (`_is_cut`); set `_slice` to 0."""
        df = join_groups(df, F.broadcast(self.per_group), keys)
        return df.withColumns(
            {"_is_cut": F.col("_cuts").isNotNull(), "_slice": F.lit(0)}
        )

    def number_slices(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Add `_is_cut` and `_slice`, the number of boundaries at or before the row's sort key."""
        sort_key = f"struct({', '.join(f'`{name}`' for name in order_by)})"
        df = self.in_first_slice(df, keys)
        # Binary search with one projection per step, so it stays within whole-stage codegen.
        for bit in reversed(range(self.most_per_group.bit_length())):
            boundary_reached = f"get(_cuts, _slice + {2**bit - 1}) <= {sort_key}"
            df = df.withColumn(
                "_slice", F.expr(f"_slice + if({boundary_reached}, {2**bit}, 0)")
            )
        # The optimizer traces a join key back to its source, which doubles in cost with each step
        # of the search. Tracing stops at a generator, so pass the result through `explode`.
        return df.withColumn("_slice", F.explode(F.array("_slice"))).drop("_cuts")


def _repartition_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each group's slices to partitions round-robin to avoid skew from hash collisions."""
    num_partitions = _get_shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(
        F.hash(*keys).cast("long") + F.col("_slice"), F.lit(num_partitions)
    ).cast("int")
    partitioned_df = df.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )
    # Spark reuses a shuffle exchange only if all consumers need the same rows and columns.
    # This always-true filter blocks predicate pushdown and column pruning because it is
    # nondeterministic and references every column.
    return partitioned_df.filter(
        (F.spark_partition_id() >= 0) | (F.hash(*partitioned_df.columns) == 0)
    )


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(df, count=F.count("*"))
    return materialized_df, metrics["count"]


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, _DEFAULT_MIN_SLICE_ROWS))
