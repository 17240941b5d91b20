"""The command line: ``python -m wardline COMMAND``, or the same through ``spark-submit``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.models.curves import DEFAULT_THRESHOLD
from wardline.models.tabular import FittedModel, TabularSettings
from wardline.models.training_state import SequenceSettings
from wardline.models.trees import BOOSTED, FOREST, SavedTrees
from wardline.operators.impute import NearestImputer
from wardline.operators.sequences import InputChoice
from wardline.plans import (
    alarms,
    deployment,
    loading,
    prepared,
    recurrent,
    reports,
    scoring,
    selection,
    tabular,
)
from wardline.plans.bundle import BundledTrees, ModelBundle
from wardline.plans.tuning import Halving, search_settings
from wardline.queries import discover_queries
from wardline.queries.inputs import load_hours_and_sets, load_tree_tables
from wardline.queries.saved_models import score_held_out_patients
from wardline.session import build_session
from wardline.sources.patient_files import read_folder, stream_folder
from wardline.sources.tables import read_hours, read_table, stream_hours
from wardline.streaming import features, files, hours

Command = Callable[[SparkSession, Namespace], DataFrame | None]
Settings = TypeVar("Settings", TabularSettings, SequenceSettings, Halving)

_PATHS = {
    "data": "folder of input tables",
    "folder": "drop folder of patient files",
    "feed": "folder in which Parquet files of hourly rows arrive",
    "prepared": "folder written by prepare-files",
    "bundle": "folder of saved models with their imputer and means",
    "trained": "folder written by a command that trains or searches",
    "output": "folder for the results",
}
_LIVE_TABLES = {
    "current-hours": hours.CURRENT_HOURS.start,
    "onset-state": hours.ONSET_STATE.start,
    "lab-activity": hours.LAB_ACTIVITY.start,
    "daily-risk-flags": hours.DAILY_RISK_FLAGS.start,
    "features": features.start_features,
}


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check every patient file and quarantine what can't be loaded."""
    return (
        loading.validate_files(read_folder(spark, args.folder), args.output)
        .groupBy("status")
        .count()
    )


def prepare_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the subfolders train and test into panels, means and sequence tables."""
    return (
        loading.prepare_from_files(spark, args.folder, args.output, seed=args.seed)
        .groupBy("dataset")
        .count()
    )


def import_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the subfolders train and test into a data folder for the reports and for training."""
    return (
        loading.import_from_files(spark, args.folder, args.output, seed=args.seed)
        .groupBy("dataset")
        .count()
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the tables that compare the classes, per patient or hour by hour."""
    if args.hourly:
        return reports.TemporalReport.of(*load_hours_and_sets(spark, args.data)).store(
            args.output
        )
    return reports.CohortReport(read_hours(spark, args.data)).store(args.output)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and evaluate boosted trees, a random forest or a logistic regression."""
    names = args.features
    if args.selection:
        names = selection.selected_features(
            spark, args.selection[0], int(args.selection[1])
        )
    options = (
        _settings_from_args(TabularSettings, args),
        names,
        args.imputer,
        args.save_model,
    )
    return tabular.train_and_evaluate(
        *load_hours_and_sets(spark, args.data), args.output, *options
    )


def train_prepared(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and evaluate a tabular model on the prepared panels."""
    panels = prepared.table_paths(args.prepared, "panels")
    return prepared.train_on_panels(
        spark,
        panels,
        args.output,
        _settings_from_args(TabularSettings, args),
        args.imputer,
    )


def select(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add features one at a time by validation F1, or go on with the selection in the output folder."""
    options = (
        _settings_from_args(TabularSettings, args),
        args.candidates,
        args.max_features,
    )
    return selection.forward_select(
        *load_hours_and_sets(spark, args.data), args.output, *options
    ).where("chosen")


def train_network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a recurrent classifier, or go on with the one in the output folder."""
    return recurrent.train_and_score(
        *load_hours_and_sets(spark, args.data),
        args.output,
        _settings_from_args(SequenceSettings, args),
    )


def train_network_on_inputs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store sequence tables with the chosen inputs and filling, and train a recurrent classifier on them."""
    choice = InputChoice(
        args.plain,
        args.counted,
        args.rated,
        args.window,
        args.lookback,
        args.filling,
        args.clip,
    )
    settings = _settings_from_args(SequenceSettings, args)
    return recurrent.train_on_inputs(
        *load_hours_and_sets(spark, args.data), args.output, choice, settings
    )


def train_network_prepared(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate a recurrent classifier on the prepared sequence tables."""
    tables = (
        prepared.table_paths(args.prepared, "sequences"),
        f"{args.prepared}/means",
    )
    return prepared.train_on_sequences(
        spark, *tables, args.output, _settings_from_args(SequenceSettings, args)
    )


def tune_network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the recurrent classifier's settings by successive halving; run it again to go on after a stop."""
    base = SequenceSettings(
        max_epochs=args.max_epochs, n_shards=args.n_shards, seed=args.seed
    )
    options = (args.trials, base, _settings_from_args(Halving, args))
    return search_settings(
        *load_hours_and_sets(spark, args.data), args.output, *options
    )


def save_bundle(spark: SparkSession, args: Namespace) -> None:
    """Save the models among the input tables together with a freshly fitted imputer and means."""
    models = (
        *load_tree_tables(spark, args.data),
        read_table(spark, args.data, "rnn_weights"),
    )
    ModelBundle.save(args.bundle, *load_hours_and_sets(spark, args.data), *models)


def publish_trees(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put the tree models that train saved, or the best that select found, in a bundle with the first's imputer."""
    models, imputers = zip(
        *(selection.load_fitted(spark, folder) for folder in args.trained)
    )
    patients = tabular.Patients.for_fitting(
        *load_hours_and_sets(spark, args.data), models[0].settings, datasets=None
    )
    bundle = deployment.publish_trees(
        args.bundle, models, replace(patients, imputer=imputers[0])
    )
    return deployment.published_nodes(bundle.trees).groupBy("model_name").count()


def publish_network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put the network that train-network kept, or the best that tune-network found, in a bundle."""
    bundle = deployment.publish_network(
        args.bundle, args.trained, read_hours(spark, args.data), args.name
    )
    return bundle.networks.table("best_epochs")


def score_saved(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score patient files with the models of a bundle, without the hourly feed."""
    return ModelBundle.load(spark, args.bundle, args.probes).score_folder(
        args.folder, args.output, args.names
    )


def explain_saved(spark: SparkSession, args: Namespace) -> None:
    """Write what each input adds to each patient's log-odds under the boosted trees of a bundle."""
    _load_bundled_trees(spark, args).explain(
        read_hours(spark, args.data)
    ).write.parquet(args.output)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Replay every stay hour by hour through a saved tree model, and write its scores and alarms."""
    model = SavedTrees.load(*load_tree_tables(spark, args.data), args.name)
    stays = alarms.backtest(
        read_hours(spark, args.data), model, args.output, args.threshold
    )
    stays.write.parquet(f"{args.output}/alarms")


def choose_thresholds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the saved models' curves, and the threshold with the best validation F1 for each."""
    return alarms.choose_thresholds(
        score_held_out_patients(spark, args.data), args.output
    )


def score_fitted(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score patient files with a model and an imputer written by train or select."""
    model = FittedModel.load(spark, args.model)
    imputer = NearestImputer.load(spark, args.imputer)
    return scoring.score_folder_with_features(
        spark, args.folder, args.output, model, imputer.probed(args.probes)
    )


def score_network(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score patient files with a network written by train-network."""
    trained = recurrent.load_trained(spark, args.model)
    return scoring.score_folder_with_network(spark, args.folder, args.output, *trained)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the hourly feed."""
    _LIVE_TABLES[args.table](
        stream_hours(spark, args.feed), args.output, args.every
    ).awaitTermination()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load patient files into a stored panel as they arrive."""
    _run_folder_stream(spark, args, files.start_ingest)


def score_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Keep each patient's newest prediction by the saved boosted trees as files arrive."""
    _run_folder_stream(
        spark,
        args,
        files.build_latest_predictions_table(
            SavedTrees.load(*load_tree_tables(spark, args.data))
        ).start,
    )


def score_arrivals_saved(spark: SparkSession, args: Namespace) -> None:
    """Keep each patient's newest prediction by a tree model of a bundle, with its imputer, as files arrive."""
    trees = _load_bundled_trees(spark, args)
    predictions = files.build_latest_predictions_table(
        trees.model(args.name), partial(trees.file_inputs, names=[args.name])
    )
    _run_folder_stream(spark, args, predictions.start)


def follow_scores(spark: SparkSession, args: Namespace) -> None:
    """Keep every patient's score by the saved boosted trees current from the hourly feed."""
    model = SavedTrees.load(*load_tree_tables(spark, args.data))
    features.start_scores(
        stream_hours(spark, args.feed), args.output, model, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show the result of a ready-made query, or write it as Parquet."""
    result = discover_queries()[args.name](spark, args.data)
    return result.write.parquet(args.output) if args.output else result


def _load_bundled_trees(spark: SparkSession, args: Namespace) -> BundledTrees:
    if not (trees := ModelBundle.load(spark, args.bundle, args.probes).trees):
        raise ValueError("the bundle has no tree models")
    return trees


def _run_folder_stream(
    spark: SparkSession, args: Namespace, start: Callable[..., StreamingQuery]
) -> None:
    """Wait for the stream, or for the query that logs its arrivals to fail."""
    spark.streams.resetTerminated()
    start(
        stream_folder(spark, args.folder, f"{args.output}/arrivals", args.every),
        args.output,
        args.every,
    )
    spark.streams.awaitAnyTermination()


def _settings_from_args(kind: type[Settings], args: Namespace) -> Settings:
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardline")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, *paths: str, settings: type | None = None) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path, help=_PATHS[path])
        for field in fields(settings) if settings else ():
            how = (
                {"action": "store_true"}
                if field.default is False
                else {"type": type(field.default)}
            )
            flag = f"--{field.name.replace('_', '-')}"
            command.add_argument(
                flag,
                default=field.default,
                help=f"{field.type}, default %(default)s",
                **how,
            )
        return command

    add(validate, "folder", "output")
    for splitting in (prepare_files, import_files):
        add(splitting, "folder", "output").add_argument("--seed", type=int, default=0)
    add(report, "data", "output").add_argument("--hourly", action="store_true")

    command = add(train, "data", "output", settings=TabularSettings)
    listed = command.add_mutually_exclusive_group()
    listed.add_argument("--features", nargs="+", help="default: all")
    listed.add_argument(
        "--selection",
        nargs=2,
        metavar=("FOLDER", "N"),
        help="the first N features that select chose",
    )
    command.add_argument("--save-model", action="store_true")
    for fitting in (
        command,
        add(train_prepared, "prepared", "output", settings=TabularSettings),
    ):
        fitting.add_argument(
            "--imputer", help="use this saved imputer instead of fitting one"
        )

    command = add(select, "data", "output", settings=TabularSettings)
    command.add_argument("--candidates", nargs="+", help="default: all features")
    command.add_argument(
        "--max-features", type=int, help="default: go on until no candidate is left"
    )

    add(train_network, "data", "output", settings=SequenceSettings)
    add(train_network_prepared, "prepared", "output", settings=SequenceSettings)
    command = add(train_network_on_inputs, "data", "output", settings=SequenceSettings)
    for name, meaning in {
        "plain": "panel columns",
        "counted": "labs to count",
        "rated": "labs to rate",
    }.items():
        command.add_argument(
            f"--{name}", nargs="*", default=getattr(InputChoice, name), help=meaning
        )
    command.add_argument("--window", type=int, default=InputChoice.window)
    command.add_argument(
        "--filling", choices=["mean", "regression"], default=InputChoice.filling
    )
    command.add_argument(
        "--no-clip",
        dest="clip",
        action="store_false",
        help="let fills leave a stay's range",
    )

    command = add(tune_network, "data", "output", settings=Halving)
    command.add_argument("--trials", type=int, default=20)
    command.add_argument("--max-epochs", type=int, default=SequenceSettings.max_epochs)
    command.add_argument("--n-shards", type=int, default=SequenceSettings.n_shards)
    command.add_argument("--seed", type=int, default=0)

    add(save_bundle, "data", "bundle")
    add(publish_trees, "data", "bundle").add_argument(
        "trained", nargs="+", help=_PATHS["trained"]
    )
    add(publish_network, "data", "bundle", "trained").add_argument(
        "--name", help="default: after its cell"
    )
    saved = add(score_saved, "bundle", "folder", "output")
    saved.add_argument("--names", nargs="+", help="default: all models")
    fitted = add(score_fitted, "folder", "output")
    fitted.add_argument("--model", required=True)
    fitted.add_argument("--imputer", required=True)
    arriving = add(score_arrivals_saved, "bundle", "folder", "output")
    for imputing in (
        saved,
        fitted,
        arriving,
        add(explain_saved, "bundle", "data", "output"),
    ):
        imputing.add_argument(
            "--probes",
            type=int,
            default=0,
            help="lists of donors to search; default: all donors",
        )
    add(score_network, "folder", "output").add_argument("--model", required=True)

    add(choose_thresholds, "data", "output")
    command = add(backtest, "data", "output")
    command.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
    for by_name in (command, arriving):
        by_name.add_argument("--name", choices=[BOOSTED, FOREST], default=BOOSTED)

    command = add(follow, "feed", "output")
    command.add_argument("--table", choices=_LIVE_TABLES, required=True)
    from_folder = (
        add(ingest, "folder", "output"),
        add(score_arrivals, "data", "folder", "output"),
        arriving,
    )
    for streaming in (
        command,
        add(follow_scores, "data", "feed", "output"),
        *from_folder,
    ):
        streaming.add_argument(
            "--every", help="such as '1 minute'; default: stop once caught up"
        )

    command = add(query, "data")
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.run(build_session(), args)
    if result is not None:
        result.show()
