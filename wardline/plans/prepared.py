"""Train models on the CSV panels and sequence tables written by ``prepare_from_files``.

Within a table, rows with the same id are treated as one patient, even if they come from several files. The data
is not split or truncated again. The same id may refer to different patients in different tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from wardline.functions.columns import quoted
from wardline.models.metrics import classification_metrics
from wardline.models.tabular import FittedModel, TabularSettings, TrainingRows
from wardline.models.training_state import SequenceSettings
from wardline.operators.features import feature_names, panel_features
from wardline.operators.impute import NearestImputer
from wardline.operators.sequences import (
    NETWORK_INPUTS,
    InputChoice,
    materialize_chunks,
    to_chunks,
)
from wardline.operators.stays import Stays
from wardline.operators.vectors import FeatureVectors
from wardline.plans.recurrent import SavedInputs, train_network
from wardline.schema import ALIGNMENT, DATASETS, LABEL, RECORD_TYPES, STORED_INPUTS_SPEC
from wardline.session import run_concurrently
from wardline.sources import filesystem
from wardline.sources.exports import read_csv, write_csv
from wardline.sources.workspace import materialize, write_and_read

_PANEL_TYPES = {**RECORD_TYPES, "id": "bigint", **dict.fromkeys(ALIGNMENT, "int")}
_SEQUENCE_TYPES = {
    **dict.fromkeys(NETWORK_INPUTS, "double"),
    LABEL: "int",
    "id": "bigint",
}
_HELD_OUT = ("val", "test")


def table_paths(prepared_dir: str, table_name: str) -> dict[str, str]:
    """Return each dataset's partition path for the ``panels`` or ``sequences`` table in ``prepared_dir``."""
    return {
        dataset: f"{prepared_dir}/{table_name}/dataset={dataset}"
        for dataset in DATASETS
    }


def train_on_panels(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    settings: TabularSettings = TabularSettings(),
    imputer_path: str | None = None,
) -> DataFrame:
    """Fit on the train panel and score val and test. Writes ``model``, ``metrics`` and, if fitted, ``imputer``."""

    def build_features(dataset: str) -> FeatureVectors:
        features_df = panel_features(
            Stays.of(_read_table(spark, paths[dataset], _PANEL_TYPES)),
            settings.window,
            settings.lookback,
        )
        return FeatureVectors.of(features_df, feature_names(settings.window)).map(
            materialize
        )

    train, *held_out = run_concurrently(
        spark, [partial(build_features, dataset) for dataset in DATASETS]
    )
    imputer = (
        NearestImputer.load(spark, imputer_path)
        if imputer_path
        else NearestImputer(train)
    )
    if not imputer_path:
        imputer.save(f"{output}/imputer")
    imputer = imputer.probed(settings.probes)
    training_rows = TrainingRows.rebalance(
        imputer.fill(train).map(materialize), [train.features], settings
    )
    model = FittedModel.fit(training_rows, settings)
    model.save(spark, f"{output}/model")
    return _evaluate(
        [model.score(imputer.fill(vectors)) for vectors in held_out], output
    )


def train_on_sequences(
    spark: SparkSession,
    paths: Mapping[str, str],
    means_path: str,
    output: str,
    settings: SequenceSettings = SequenceSettings(),
) -> DataFrame:
    """Train with ``train_network`` and score val and test. Also writes the input settings, means and ``metrics``."""

    def load_sequences(dataset: str) -> Stays:
        stays = Stays.of(
            _read_table(spark, paths[dataset], _SEQUENCE_TYPES), STORED_INPUTS_SPEC
        )
        labelled_stays = stays.with_totals({"_label": ("max", LABEL)}).with_columns(
            {LABEL: "_label"}
        )
        return materialize_chunks(to_chunks(labelled_stays, [LABEL]))

    train, val, test = run_concurrently(
        spark, [partial(load_sequences, dataset) for dataset in DATASETS]
    )
    means = dict(read_csv(spark, means_path, "feature string, mean double").collect())
    SavedInputs(InputChoice(), means).save(spark, output)
    network = train_network(train, val, output, settings).network
    return _evaluate([network.score(val), network.score(test)], output)


def _read_table(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV table and add a ``row_id`` to break ties between rows of the same hour.

    An empty dataset has no partition directory, so a missing path yields an empty DataFrame.
    """
    schema = ", ".join(
        f"{quoted(name)} {dtype}" for name, dtype in column_types.items()
    )
    df = (
        read_csv(spark, path, schema)
        if filesystem.exists(spark, path)
        else spark.createDataFrame([], schema)
    )
    return write_and_read(df.withColumn("row_id", monotonically_increasing_id()))


def _evaluate(held_out_scores: list[DataFrame], output: str) -> DataFrame:
    score_dfs = [
        scores.select(
            lit(dataset).alias("dataset"), "id", LABEL, "probability", "predicted"
        )
        for dataset, scores in zip(_HELD_OUT, held_out_scores)
    ]
    scores = materialize(reduce(DataFrame.union, score_dfs))
    write_csv(classification_metrics(scores, ["dataset"]), f"{output}/metrics")
    return scores
