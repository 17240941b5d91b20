"""The two standard reports comparing septic and non-septic patients: one per patient and one per hour."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardline.functions.clinical import rate_bin
from wardline.functions.columns import quoted, select_features, with_columns
from wardline.operators.activity import (
    count_name,
    observation_counts,
    with_rolling_counts,
)
from wardline.operators.comparison import (
    compare_means,
    correlation_matrix,
    label_correlations,
    mean_trajectories,
)
from wardline.operators.distributions import class_densities, class_histograms
from wardline.operators.features import FEATURES, RATES, stay_features, stay_maxima
from wardline.operators.panel import (
    truncate_and_align,
    filter_to_lookback,
    truncate_at_onset,
)
from wardline.operators.profile import (
    class_distribution,
    completeness_by_class,
    count_categories,
    describe_columns,
)
from wardline.operators.sequences import INPUT_VITALS, NETWORK_INPUTS
from wardline.operators.stays import Stays
from wardline.plans.prepare import network_inputs
from wardline.schema import DEFAULT_LOOKBACK, LABEL, LABS, OFFSET, PANEL_FIELDS
from wardline.session import run_concurrently
from wardline.sources.stored import replace_table
from wardline.sources.workspace import materialize, write_and_read


class CohortReport:
    """Report on missing data, demographics, lab activity, distributions and statistical tests; one method per table."""

    def __init__(self, hours: DataFrame) -> None:
        self.hours = hours

    @cached_property
    def stays(self) -> Stays:
        return Stays.of(self.hours)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, materialized for the comparisons that scan it more than once."""
        return write_and_read(stay_features(self.stays))

    def _features_for_one_pass(self) -> DataFrame:
        """Return the materialized table if available, otherwise a lazy plan so Spark can prune unused features."""
        return self.features if "features" in vars(self) else stay_features(self.stays)

    def panel_completeness(self) -> DataFrame:
        return completeness_by_class(
            filter_to_lookback(truncate_and_align(self.stays)).rows(), PANEL_FIELDS
        )

    def feature_completeness(self) -> DataFrame:
        features = self._features_for_one_pass()
        return completeness_by_class(features, features.columns)

    def patient_demographics(self) -> DataFrame:
        return stay_maxima(truncate_at_onset(self.hours), ["gender", "age", "iculos"])

    def category_counts(self) -> DataFrame:
        return count_categories(self.patient_demographics(), [LABEL, "gender"])

    def describe_lab_counts(self) -> DataFrame:
        counts = materialize(
            observation_counts(truncate_at_onset(self.hours), LABS).drop("id")
        )
        return describe_columns(counts, counts.columns)

    def rolling_count_distribution(self) -> DataFrame:
        counts = with_rolling_counts(truncate_and_align(self.stays), LABS).rows(
            LABEL, *map(count_name, LABS)
        )
        distribution = class_distribution(counts.toDF(LABEL, *LABS), LABS)
        return distribution.selectExpr(
            "feature AS lab",
            LABEL,
            "int(value) AS window_count",
            "n AS n_rows",
            "share",
        )

    def binned_rate_distribution(self) -> DataFrame:
        features = self._features_for_one_pass()
        rate_cols = select_features(features, contains=count_name("")).columns
        binned = with_columns(
            features, {name: rate_bin(quoted(name)) for name in rate_cols}
        )
        distribution = class_distribution(binned, rate_cols)
        return distribution.withColumnsRenamed({"value": "bin", "n": "n_patients"})

    def feature_histograms(self) -> DataFrame:
        return class_histograms(self.features, FEATURES)

    def feature_densities(self) -> DataFrame:
        return class_densities(self.features, FEATURES)

    def welch_tests(self) -> DataFrame:
        """Run Welch's t-tests. Sepsis lowers blood pressure, so the systolic features use a one-sided test."""
        tested_features = [name for name in FEATURES if name != "gender"]
        alternatives = {
            name: "less" for name in tested_features if name.startswith("sbp")
        }
        return compare_means(
            self._features_for_one_pass(), tested_features, alternatives
        )

    def store(self, output: str) -> DataFrame:
        """Overwrite all ten tables under ``output`` and return their row counts."""
        builders = (
            self.panel_completeness,
            self.feature_completeness,
            self.patient_demographics,
            self.category_counts,
            self.describe_lab_counts,
            self.rolling_count_distribution,
            self.binned_rate_distribution,
            self.feature_histograms,
            self.feature_densities,
            self.welch_tests,
        )
        # Materialize the shared feature table here, before the report tables are built concurrently.
        spark = self.features.sparkSession
        return _store_tables(
            spark, {builder.__name__: builder for builder in builders}, output
        )


class TemporalReport:
    """Report on trends and correlations of the hourly inputs leading up to the anchor; one method per table."""

    def __init__(self, inputs: DataFrame) -> None:
        self.inputs = inputs

    @classmethod
    def of(cls, hours: DataFrame, splits: DataFrame) -> TemporalReport:
        """Create the report for the combined training and validation sets."""
        inputs = network_inputs(hours, splits, datasets=["train", "val"])
        return cls(inputs.rows("id", LABEL, *NETWORK_INPUTS))

    def class_trajectories(self) -> DataFrame:
        input_cols = [name for name in NETWORK_INPUTS if name != OFFSET]
        return mean_trajectories(self.inputs, input_cols).withColumn(
            OFFSET, col(OFFSET).cast("int")
        )

    def label_correlation_by_offset(self) -> DataFrame:
        lookback_df = self.inputs.where(col(OFFSET).between(-DEFAULT_LOOKBACK, 0))
        return label_correlations(lookback_df, [*INPUT_VITALS, *RATES]).withColumn(
            OFFSET, col(OFFSET).cast("int")
        )

    def vital_correlation_matrix(self) -> DataFrame:
        return correlation_matrix(
            self.inputs.where(f"{OFFSET} = 0"), [*INPUT_VITALS, LABEL]
        )

    def store(self, output: str) -> DataFrame:
        """Overwrite all three tables under ``output``; return their row counts and the input row and patient counts."""
        report = TemporalReport(materialize(self.inputs))
        builders = (
            report.class_trajectories,
            report.label_correlation_by_offset,
            report.vital_correlation_matrix,
        )
        row_counts = _store_tables(
            self.inputs.sparkSession,
            {builder.__name__: builder for builder in builders},
            output,
        )
        input_counts = report.inputs.selectExpr(
            "count(*) AS input_rows", "count(DISTINCT id) AS input_patients"
        ).first()
        return row_counts.withColumns(
            {
                name: lit(count).cast("bigint")
                for name, count in input_counts.asDict().items()
            }
        )


def _store_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], output: str
) -> DataFrame:
    def write_and_count(name: str) -> DataFrame:
        written_df = replace_table(builders[name](), f"{output}/{name}")
        return written_df.agg(
            lit(name).alias("table_name"), F.count("*").alias("n_rows")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(write_and_count, name) for name in builders]),
    )
