"""Histograms, box plot statistics and kernel density estimates per feature and class.

Each operator first aggregates by feature and class, then broadcast-joins that summary back to the
values. The summary has two rows per column regardless of input size. The input is scanned more
than once, so callers should pass a persisted or materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, count, expr

from wardline.functions.columns import double, unpivot_features, aliased_columns
from wardline.operators.quantiles import QUARTILES, quartiles_of_columns
from wardline.schema import LABEL
from wardline.settings import compute_task_count
from wardline.sources.workspace import materialize

_GROUP_KEYS = ["feature", LABEL]

# Spreads below this tolerance are treated as zero, and values within it of a boundary as on the boundary.
_TOLERANCE = double(1e-9)

# Truncation radius in bandwidths. At this distance a Gaussian kernel has decayed to 1e-31 of its peak.
_KERNEL_RADIUS = 12

_VALUES_PER_TASK = (5_000, 5_000_000)


def class_histograms(
    df: DataFrame, columns: Sequence[str], max_bins: int = 50
) -> DataFrame:
    """Compute equal-width histograms using the Freedman-Diaconis rule, including empty bins."""
    long_df = unpivot_features(df, columns, keep=[LABEL])
    agg_exprs = {
        "n": "count(*)",
        "lowest": "min(value)",
        "span": "max(value) - min(value)",
    }
    n_bins = f"if(q3 - q1 < {_TOLERANCE}, floor(sqrt(n)), ceil(span * pow(n, 1D / 3) / (2 * (q3 - q1)) - {_TOLERANCE}))"
    bins_df = materialize(
        quartiles_of_columns(df, columns, agg_exprs, by=[LABEL])
        .selectExpr(
            "*",
            f"if(span < {_TOLERANCE}, 1, int(greatest(1, least({n_bins}, {max_bins})))) AS bins",
        )
        .selectExpr(
            *_GROUP_KEYS,
            "n",
            "lowest",
            "bins",
            f"if(span < {_TOLERANCE}, 0, span / bins) AS width",
        )
    )
    bin_no = f"if(width = 0, 0, int(least(bins - 1, floor((value - lowest) / width + {_TOLERANCE}))))"
    counts_df = (
        long_df.join(broadcast(bins_df), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, expr(bin_no).alias("bin_no"))
        .count()
    )
    return (
        bins_df.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin_no")
        .join(counts_df, [*_GROUP_KEYS, "bin_no"], "left")
        .selectExpr(
            *_GROUP_KEYS,
            "bin_no",
            "lowest",
            "width",
            "coalesce(count, 0) AS n_patients",
            "try_divide(coalesce(count, 0), n * width) AS density",
        )
    )


def class_box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers extending up to 1.5 * IQR, and the number of outliers beyond them."""
    long_df = unpivot_features(df, columns, keep=[LABEL])
    quartiles_df = quartiles_of_columns(df, columns, {}, by=[LABEL])
    is_inlier = f"greatest(q1 - value, value - q3) <= 1.5D * (q3 - q1) + {_TOLERANCE}"
    agg_exprs = {
        "n": "count(*)",
        **{name: f"min({name})" for name in QUARTILES},
        "low_whisker": f"min(if({is_inlier}, least(value, q1), q1))",
        "high_whisker": f"max(if({is_inlier}, greatest(value, q3), q3))",
        "n_outliers": f"count_if(NOT ({is_inlier}))",
    }
    return (
        long_df.join(broadcast(quartiles_df), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(*aliased_columns(agg_exprs))
    )


def class_densities(
    df: DataFrame,
    columns: Sequence[str],
    n_points: int = 200,
    bins_per_bandwidth: int | None = None,
) -> DataFrame:
    """Compute Gaussian kernel density estimates on an evenly spaced grid, using Scott's rule for the bandwidth.

    Equal values are grouped, and each contributes only to grid points within the kernel radius.
    With ``bins_per_bandwidth`` set to ``b``, values in each bin of ``1 / b`` bandwidths are replaced by their mean.
    The cost is then nearly independent of the row count, and the relative error is at most ``18 / b**2``.
    """
    long_df = unpivot_features(df, columns, keep=[LABEL])
    agg_exprs = {
        "n": "count(*)",
        "std": "stddev_samp(value)",
        "lowest": "min(value)",
        "highest": "max(value)",
    }
    grids_df = materialize(
        long_df.groupBy(*_GROUP_KEYS)
        .agg(*aliased_columns(agg_exprs))
        .where(f"std >= {_TOLERANCE}")
        .selectExpr("*", "std * pow(n, -0.2D) AS h")
        .selectExpr(
            *_GROUP_KEYS,
            "n",
            "h",
            "lowest - 3 * h AS start",
            f"(highest - lowest + 6 * h) / {n_points - 1} AS step",
        )
    )
    bin_no = (
        "value"
        if bins_per_bandwidth is None
        else f"floor((value - start) / h * {bins_per_bandwidth})"
    )
    centres_df = (
        long_df.join(broadcast(grids_df), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, expr(bin_no).alias("bin_no"))
        .agg(count("*").alias("weight"), avg("value").alias("centre"))
        # The centres are small but CPU-intensive; Spark would otherwise coalesce them into a few partitions.
        .repartition(
            compute_task_count(
                df.sparkSession, df.count() * len(columns), *_VALUES_PER_TASK
            )
        )
    )
    first_point = (
        f"int(greatest(0, floor((centre - {_KERNEL_RADIUS} * h - start) / step)))"
    )
    last_point = f"int(least({n_points - 1}, ceil((centre + {_KERNEL_RADIUS} * h - start) / step)))"
    kernel_sums_df = (
        centres_df.join(broadcast(grids_df), _GROUP_KEYS)
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .selectExpr(
            *_GROUP_KEYS,
            "point_no",
            "weight",
            "(start + point_no * step - centre) / h AS z",
        )
        .groupBy(*_GROUP_KEYS, "point_no")
        .agg(expr("sum(weight * exp(-z * z / 2)) AS kernels"))
    )
    density = "kernels / (n * h * sqrt(2 * pi()))"
    return (
        grids_df.selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .join(kernel_sums_df, [*_GROUP_KEYS, "point_no"], "left")
        .selectExpr(
            *_GROUP_KEYS,
            "point_no",
            "start + point_no * step AS x",
            f"{density} AS density",
        )
        .withColumn("density", expr("if(density >= 1e-12, density, 0)"))
    )
