"""Queries that profile the data and compare septic and non-septic patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.activity import patients_measured_by_day
from wardline.operators.distributions import class_box_stats, class_densities
from wardline.operators.features import FEATURES
from wardline.operators.profile import sketch_quartiles
from wardline.operators.ranking import top_row_per_group
from wardline.plans.reports import CohortReport, TemporalReport
from wardline.queries.inputs import load_hours_and_sets, load_panel
from wardline.schema import LABEL, LABS, MEASURES, OFFSET, VITALS
from wardline.sources.tables import read_hours
from wardline.sources.workspace import materialize, new_scratch_path


def _cohort_report(spark: SparkSession, data_dir: str) -> CohortReport:
    return CohortReport(read_hours(spark, data_dir))


def _temporal_report(spark: SparkSession, data_dir: str) -> TemporalReport:
    return TemporalReport.of(*load_hours_and_sets(spark, data_dir))


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten patient-level class comparison tables and return their row counts."""
    return _cohort_report(spark, data_dir).store(
        new_scratch_path(spark, "cohort-report")
    )


def temporal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three hourly class comparison tables and return their row counts."""
    return _temporal_report(spark, data_dir).store(
        new_scratch_path(spark, "temporal-report")
    )


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's label, gender, age and last panel hour."""
    return _cohort_report(spark, data_dir).patient_demographics()


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by class and by gender, both overall and within each class."""
    return _cohort_report(spark, data_dir).category_counts()


def describe_lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the per-patient result counts for each lab, with exact quartiles."""
    return _cohort_report(spark, data_dir).describe_lab_counts()


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null percentage of each hourly column in the lookback window, by class."""
    return _cohort_report(spark, data_dir).panel_completeness()


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null percentage of each feature table column before imputation, by class."""
    return _cohort_report(spark, data_dir).feature_completeness()


def rolling_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of hourly rows with each rolling result count, by lab and class."""
    return _cohort_report(spark, data_dir).rolling_count_distribution()


def binned_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the mean rolling lab counts and compute the fraction of patients in each bin, by class."""
    return _cohort_report(spark, data_dir).binned_rate_distribution()


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram per feature and class, choosing the number of bins from the data."""
    return _cohort_report(spark, data_dir).feature_histograms()


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate per feature and class."""
    return _cohort_report(spark, data_dir).feature_densities()


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per feature and class."""
    return class_box_stats(_cohort_report(spark, data_dir).features, FEATURES)


def welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class means of every feature except gender using Welch's t-test."""
    return _cohort_report(spark, data_dir).welch_tests()


def class_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each hourly input by class and offset from onset or the end of the stay."""
    return _temporal_report(spark, data_dir).class_trajectories()


def label_correlation_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each vital and lab rate with the label at each offset up to the anchor hour."""
    return _temporal_report(spark, data_dir).label_correlation_by_offset()


def strongest_signal_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vital or lab rate with the highest absolute label correlation at each offset up to the anchor hour."""
    correlations = (
        label_correlation_by_offset(spark, data_dir)
        .dropna()
        .withColumn("strength", F.abs("r"))
    )
    return top_row_per_group(correlations, [OFFSET], "strength", "feature").drop(
        "strength"
    )


def vital_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the vitals and the label at the anchor hour."""
    return _temporal_report(spark, data_dir).vital_correlation_matrix()


def approx_measurement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and approximate quartiles of each hourly vital and lab, by class."""
    return sketch_quartiles(
        load_panel(spark, data_dir).rows(), MEASURES
    ).withColumnRenamed("feature", "measure")


def approx_vital_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each vital's density curve over all panel rows, by class, to within 0.5%."""
    vitals = materialize(load_panel(spark, data_dir).rows(LABEL, *VITALS))
    return class_densities(vitals, VITALS, bins_per_bandwidth=64).withColumnRenamed(
        "feature", "measure"
    )


def approx_patients_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients tested, by lab and day of stay."""
    return patients_measured_by_day(
        read_hours(spark, data_dir), LABS
    ).withColumnRenamed("feature", "lab")
