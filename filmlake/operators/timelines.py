"""Time-ordered window functions for skewed keys with too many rows to sort in one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmlake.operators.relational import skew_join
from filmlake.session import get_shuffle_partitions
from filmlake.workspace import staged

MAX_SLICE_ROWS = 100_000
SAMPLES_PER_SLICE = 200


class Timelines:
    """Window operations partitioned by non-null ``keys`` and ordered by ``time_col``, which can be any numeric column.

    Sampling identifies keys with more than ``max_rows`` rows and the time boundaries for splitting them into
    slices. Windows run within each slice, and state is propagated between slices through a summary table with
    one row per slice. Sampling only affects load balancing: results are exact for any boundaries. If no key
    is skewed, each method uses a single regular window.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        max_rows: int = MAX_SLICE_ROWS,
    ):
        self.keys = list(keys)
        self.time = time_col
        self._cuts = self._find_cuts(df, max_rows)

    @property
    def is_cut(self) -> bool:
        return self._cuts is not None

    def with_preceding(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        then_by: Sequence[Column] = (),
    ) -> DataFrame:
        """Add the last non-null ``value`` from the key's preceding rows, breaking time ties with ``then_by``."""
        order_by = [F.col(self.time), *then_by]
        slice_agg = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
        return self._scan(
            df,
            output_col,
            value,
            _last_non_null,
            F.coalesce,
            slice_agg,
            order_by,
            F.asc,
        )

    def with_following(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the first non-null ``value`` from the key's following rows."""
        slice_agg = F.min_by(value, F.when(value.isNotNull(), F.col(self.time)))
        return self._scan(
            df,
            output_col,
            value,
            _last_non_null,
            F.coalesce,
            slice_agg,
            [F.col(self.time)],
            F.desc,
        )

    def with_position(
        self, df: DataFrame, output_col: str, then_by: Sequence[Column] = ()
    ) -> DataFrame:
        """Add a 1-based row number within each key, breaking time ties with ``then_by``."""

        def to_row_number(*preceding_counts: Column) -> Column:
            return sum(
                (F.coalesce(count, F.lit(0)) for count in preceding_counts), F.lit(1)
            )

        return self._scan(
            df,
            output_col,
            F.lit(1),
            F.sum,
            to_row_number,
            F.count("*"),
            [F.col(self.time), *then_by],
            F.asc,
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[..., Column],
        slice_agg: Column,
        order_by: list[Column],
        direction: Callable[[Column | str], Column],
    ) -> DataFrame:
        """Aggregate ``value`` over preceding rows and ``slice_agg`` over preceding slices, then combine the two."""
        order_by = [direction(col) for col in order_by]
        if not self.is_cut:
            return df.withColumn(
                output_col,
                combine_fn(
                    agg_fn(value).over(_preceding_rows_window(self.keys, order_by))
                ),
            )

        slice_key = [*self.keys, "_slice"]
        slice_index = F.array_size(
            F.filter("_cuts", lambda boundary: boundary < F.col(self.time))
        )
        sliced_df = (
            skew_join(df, self._cuts, self.keys, "left")
            .withColumn("_slice", slice_index)
            .drop("_cuts")
        )
        sliced_df = staged(
            sliced_df.withColumn(
                "_inside",
                agg_fn(value).over(_preceding_rows_window(slice_key, order_by)),
            ),
            "timeline",
        )
        summary_df = (
            sliced_df.filter(F.col("_slice").isNotNull())
            .groupBy(slice_key)
            .agg(slice_agg.alias("_summary"))
        )
        prefix_agg = agg_fn(F.col("_summary")).over(
            _preceding_rows_window(self.keys, [direction("_slice")])
        )
        joined_df = skew_join(
            sliced_df,
            staged(summary_df.select(*slice_key, prefix_agg.alias("_carried"))),
            slice_key,
            "left",
        )
        return joined_df.select(
            *df.columns,
            combine_fn(F.col("_inside"), F.col("_carried")).alias(output_col),
        )

    def _find_cuts(self, df: DataFrame, max_rows: int) -> DataFrame | None:
        fraction = min(1.0, SAMPLES_PER_SLICE / max_rows)
        sample_df = df.select(*self.keys, self.time).sample(fraction, seed=0)
        skewed_keys = (
            sample_df.groupBy(self.keys)
            .count()
            .filter(F.col("count") > max_rows * fraction)
        )
        max_sample_count = skewed_keys.agg(F.max("count")).first()[0]
        if max_sample_count is None:
            return None
        num_slices = min(
            math.ceil(max_sample_count / fraction / max_rows),
            4 * get_shuffle_partitions(df.sparkSession),
        )
        boundaries = F.percentile_approx(
            self.time, [i / num_slices for i in range(1, num_slices)], 100 * num_slices
        )
        skewed_sample_df = skew_join(
            sample_df, skewed_keys.drop("count"), self.keys, "left_semi"
        )
        return staged(
            skewed_sample_df.groupBy(self.keys).agg(boundaries.alias("_cuts")), "cuts"
        )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
