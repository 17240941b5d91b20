"""Schemas and readers for input tables, each a Parquet file or directory at ``data_dir/TABLE.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardline.functions.columns import nan_to_null
from wardline.schema import RECORD_TYPES
from wardline.settings import MAX_FILE_AGE_DAYS
from wardline.sources import filesystem

_RECORD_DDL = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())

SCHEMAS = {
    "icu_hours": f"row_id bigint, id bigint, {_RECORD_DDL}, received_at timestamp_ntz",
    "patient_files": "file_path string, body string, received_at timestamp_ntz",
    "patient_sets": "id bigint, dataset string",
    "patient_lists": "id bigint, list_name string",
    "model_features": "model_name string, feature_pos int, feature string",
    "tree_nodes": """model_name string, tree_no int, node_no int, feature_pos int, threshold double,
        left_no int, right_no int, missing_left boolean, leaf_value double, gain double""",
    "rnn_weights": """model_name string, layer_no int, direction_no int, gate string, unit_no int,
        in_weights array<double>, in_bias double, state_weights array<double>, state_bias double""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly feed, normalizing NaN to null."""
    return nan_to_null(read_table(spark, data_dir, "icu_hours"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame for results that scale with a model or its history, not the data."""
    arrow_schema = ddl_to_arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(1)


def resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams accept only directories and glob patterns."""
    if not filesystem.is_file(spark, path):
        return path
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    return f"{folder}/{{{name}}}"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader with the configured ``maxFileAge``.

    Spark's default would skip files more than a week older than the latest file.
    """
    return spark.readStream.option("maxFileAge", f"{MAX_FILE_AGE_DAYS.of(spark)}d")


def stream_hours(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the hourly feed from Parquet files arriving at ``path``."""
    reader = (
        create_file_stream_reader(spark)
        .schema(SCHEMAS["icu_hours"])
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return nan_to_null(reader.parquet(resolve_stream_path(spark, path)))
