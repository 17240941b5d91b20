"""Skew-tolerant per-stay windows, joins and aggregations, for data where one stay may hold most of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    row_number,
)

from wardline.functions.columns import (
    aliased_columns,
    presence_mask,
    quoted,
    with_columns,
)
from wardline.operators.slicing import Slicing, find_slicing
from wardline.schema import FEED_SPEC, PanelSpec
from wardline.settings import MAX_BROADCAST_STAYS, SORTED_ROWS, compute_task_count
from wardline.sources.workspace import write_and_read

SLICE = "_slice"
_PRESENT = "_present"

Step = Callable[[DataFrame], DataFrame]

# ``{name: (function, SQL)}``. Each of these functions can also merge its own partial aggregates.
Aggregations = Mapping[str, tuple[Literal["sum", "min", "max", "bit_or"], str]]
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
    "bit_or": "coalesce({0} | {1}, {0}, {1})",
}


@dataclass(frozen=True)
class Stays:
    """Hourly rows, split into short and long stays to handle data skew.

    ``short`` stays fit in a single task. They are shuffled by key once, and all later windows, joins and
    aggregations reuse that partitioning. ``long`` stays, such as the placeholder key shared by
    unidentified patients, are never shuffled into one partition: their windows run per slice, and
    cross-slice state comes from tables with one row per stay or slice, bounded by
    ``slicing.MAX_SLICES``. ``long`` is None if there are no long stays. Building those tables takes
    extra passes, so ``long`` is materialized with its current columns before its first window.
    ``is_dealt`` means ``short`` is already split by key into partitions small enough to sort in memory.
    """

    spec: PanelSpec
    short: DataFrame
    long: DataFrame | None = None
    slicing: Slicing | None = None
    is_stored: bool = False
    is_dealt: bool = False

    @classmethod
    def of(cls, df: DataFrame, spec: PanelSpec = FEED_SPEC) -> Stays:
        """Create from stays of any length, scanning the key and order columns to detect and slice long stays."""
        slicing = find_slicing(df, spec)
        stays = cls.bounded(df, spec)
        if slicing is None:
            return stays
        long_df = stays.short.where(slicing.is_long).withColumn(SLICE, slicing.slice_no)
        return cls(spec, stays.short.where(~slicing.is_long), long_df, slicing)

    @classmethod
    def bounded(cls, df: DataFrame, spec: PanelSpec) -> Stays:
        """Create from stays known to fit in a single task, for example because each came from one file."""
        return cls(
            spec, df.selectExpr("*", f"{presence_mask(spec.sparse)} AS {_PRESENT}")
        )

    def observed(self, name: str) -> str:
        """Return a SQL expression that is 1 where the column was non-null in the input, otherwise 0.

        Sparse columns are looked up in a single bitmask, so counting them doesn't shuffle their values.
        """
        if name in self.spec.sparse:
            return f"(shiftright({_PRESENT}, {self.spec.sparse.index(name)}) & 1)"
        return f"if({quoted(name)} IS NULL, 0L, 1L)"

    def map(self, transform: Step, long_transform: Step | None = None) -> Stays:
        """Apply ``transform`` to all stays, using ``long_transform`` for long stays instead if given."""
        long_df = (
            None if self.long is None else (long_transform or transform)(self.long)
        )
        return replace(self, short=transform(self.short), long=long_df)

    def map_long(self, transform: Step) -> Stays:
        return self.map(lambda df: df, transform)

    def in_bounded_tasks(self, n_copies: int = 1) -> Stays:
        """Repartition short stays and long-stay slices so each task can sort ``n_copies`` of its rows in memory.

        Spark sizes partitions by compressed bytes, and these sparse rows are many times larger uncompressed.
        This triggers a row count, so call it before any expensive transformation.
        """
        short_df = _repartition_if_large(
            self.short, self.short.count() * n_copies, self.spec.key
        )
        return replace(self, short=short_df, is_dealt=True).slices_in_bounded_tasks(
            n_copies
        )

    def short_in_bounded_tasks(self) -> Stays:
        """Apply ``in_bounded_tasks`` to short stays only, unless it has already been applied."""
        return (
            self if self.is_dealt else replace(self.in_bounded_tasks(), long=self.long)
        )

    def slices_in_bounded_tasks(self, n_copies: int = 1) -> Stays:
        """Apply ``in_bounded_tasks`` to long stays only. Their partitioning is not preserved across windows."""
        return self.map_long(
            lambda df: _repartition_if_large(
                df, self.slicing.n_rows * n_copies, self.spec.key, SLICE
            )
        )

    def where(self, condition: str) -> Stays:
        return self.map(lambda df: df.where(condition))

    def with_columns(self, expressions: Mapping[str, str]) -> Stays:
        return self.map(lambda df: with_columns(df, expressions))

    def select(self, *names: str) -> Stays:
        columns = list(map(quoted, names))
        return self.map(
            lambda df: df.selectExpr(*columns),
            lambda df: df.selectExpr(SLICE, *columns),
        )

    def drop(self, *names: str) -> Stays:
        return self.map(lambda df: df.drop(*names))

    def rows(self, *names: str) -> DataFrame:
        """Union short and long stays into one DataFrame, selecting the named columns (all by default)."""
        df = (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(SLICE))
        )
        return df.selectExpr(*map(quoted, names)) if names else df.drop(_PRESENT)

    def aggregate(
        self, expressions: Mapping[str, str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate to one row per stay and ``by`` group. Long stays are partially aggregated before the shuffle."""
        agg_cols = aliased_columns(expressions)
        return self.map(lambda df: df.groupBy(self.spec.key, *by).agg(*agg_cols)).rows()

    def join(self, per_stay_df: DataFrame, how: str = "inner") -> Stays:
        """Join a DataFrame with at most one row per stay. Supports inner, left, left_semi and left_anti joins."""
        key = self.spec.key
        return self.map(
            lambda df: df.join(per_stay_df, key, how),
            lambda df: df.join(
                broadcast(per_stay_df.where(self.slicing.is_long)), key, how
            ),
        )

    def join_in_bounded_tasks(
        self, per_stay_df: DataFrame, how: str = "inner"
    ) -> Stays:
        """Inner or left ``join`` a narrow DataFrame and apply ``short_in_bounded_tasks``, shuffling the rows once."""
        if per_stay_df.count() <= MAX_BROADCAST_STAYS.of(per_stay_df.sparkSession):
            return self.join(broadcast(per_stay_df), how).short_in_bounded_tasks()
        return self.short_in_bounded_tasks().join(per_stay_df, how)

    def with_totals(self, aggs: Aggregations, by: Sequence[str] = ()) -> Stays:
        """Add whole-stay aggregates to each row, optionally grouped by the low-cardinality ``by`` columns."""
        group_cols = [self.spec.key, *by]
        agg_exprs = _aggregate_expressions(aggs)
        # Every row has a match, but a left join lets Spark eliminate the join when the totals are unused.
        return self._stored().map(
            lambda df: self._windowed(
                df, agg_exprs, "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING", by
            ),
            lambda df: df.join(
                broadcast(df.groupBy(*group_cols).agg(*aliased_columns(agg_exprs))),
                group_cols,
                "left",
            ),
        )

    def with_running(self, aggs: Aggregations) -> Stays:
        """Add cumulative aggregates over each stay, up to and including the current row."""
        key = self.spec.key
        agg_exprs = _aggregate_expressions(aggs)
        prefix_cols = {name: f"_earlier_{i}" for i, name in enumerate(aggs)}
        frame = "UNBOUNDED PRECEDING AND CURRENT ROW"

        def compute_running_by_slice(df: DataFrame) -> DataFrame:
            prefix_window = f"PARTITION BY {key} ORDER BY {SLICE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            prefix_exprs = {
                prefix_cols[name]: f"{func}({quoted(name)}) OVER ({prefix_window})"
                for name, (func, _) in aggs.items()
            }
            prefix_df = (
                df.groupBy(key, SLICE)
                .agg(*aliased_columns(agg_exprs))
                .select(key, SLICE, *aliased_columns(prefix_exprs))
            )
            merge_exprs = {
                name: _MERGE_TEMPLATES[func].format(quoted(name), prefix_cols[name])
                for name, (func, _) in aggs.items()
            }
            partial_df = self._windowed(df, agg_exprs, frame, [SLICE])
            return with_columns(
                partial_df.join(broadcast(prefix_df), [key, SLICE]), merge_exprs
            ).drop(*prefix_cols.values())

        return self._stored().map(
            lambda df: self._windowed(df, agg_exprs, frame), compute_running_by_slice
        )

    def with_trailing(self, aggs: Aggregations, n_preceding: int) -> Stays:
        """Add rolling aggregates over the current row and the ``n_preceding`` rows before it in the stay."""
        if n_preceding < 1:
            raise ValueError("a trailing window must reach back at least one row")
        frame = f"{n_preceding} PRECEDING AND CURRENT ROW"

        def compute_trailing_by_slice(df: DataFrame) -> DataFrame:
            input_exprs = {
                f"_input_{i}": sql for i, (_, sql) in enumerate(aggs.values())
            }
            agg_exprs = {
                name: f"{func}({column})"
                for (name, (func, _)), column in zip(aggs.items(), input_exprs)
            }
            df = with_columns(df, {**input_exprs, "_is_own": "true"})
            extended_df = df.unionByName(
                self._borrowed(df, list(input_exprs), n_preceding),
                allowMissingColumns=True,
            )
            partitioned_df = _repartition_if_large(
                extended_df, self.slicing.n_rows, self.spec.key, SLICE
            )
            return (
                self._windowed(partitioned_df, agg_exprs, frame, [SLICE])
                .where("_is_own")
                .drop("_is_own", *input_exprs)
            )

        return self._stored().map(
            lambda df: self._windowed(df, _aggregate_expressions(aggs), frame),
            compute_trailing_by_slice,
        )

    def _stored(self) -> Stays:
        return (
            self
            if self.is_stored
            else replace(self.map_long(write_and_read), is_stored=True)
        )

    def _borrowed(
        self, df: DataFrame, columns: Sequence[str], n_preceding: int
    ) -> DataFrame:
        """Return the overlap rows for each slice: copies of the ``n_preceding`` rows immediately before it.

        The overlap can span several slices if they are very short, so each of a slice's tail rows is
        replicated to the slices containing the next ``n_preceding`` tail rows.
        """
        key, order_cols = self.spec.key, self.spec.order
        reverse_window = Window.partitionBy(key, SLICE).orderBy(*map(desc, order_cols))
        lookahead_window = (
            Window.partitionBy(key).orderBy(*order_cols).rowsBetween(1, n_preceding)
        )
        return (
            df.select(
                key,
                SLICE,
                *order_cols,
                *columns,
                row_number().over(reverse_window).alias("_from_end"),
            )
            .where(f"_from_end <= {n_preceding}")
            .withColumn(
                "_borrowers",
                array_remove(collect_set(SLICE).over(lookahead_window), col(SLICE)),
            )
            .select(key, explode("_borrowers").alias(SLICE), *order_cols, *columns)
        )

    def _windowed(
        self,
        df: DataFrame,
        agg_exprs: Mapping[str, str],
        frame: str,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Add window aggregates. Even unbounded frames are ordered, so that all windows share a single sort."""
        partition_by = ", ".join([self.spec.key, *by])
        order_by = ", ".join(self.spec.order)
        window_sql = (
            f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN {frame}"
        )
        return df.selectExpr(
            "*",
            *(
                f"{sql} OVER ({window_sql}) AS {quoted(name)}"
                for name, sql in agg_exprs.items()
            ),
        )


def _repartition_if_large(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    max_rows = SORTED_ROWS.of(df.sparkSession)
    return (
        df.repartition(compute_task_count(df.sparkSession, n_rows, 1, max_rows), *keys)
        if n_rows > max_rows
        else df
    )


def _aggregate_expressions(aggs: Aggregations) -> dict[str, str]:
    return {name: f"{func}({sql})" for name, (func, sql) in aggs.items()}
