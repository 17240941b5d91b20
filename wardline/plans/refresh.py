"""Incrementally refresh a stored feature table, recomputing only the patients affected by new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from wardline.operators.features import stay_features
from wardline.operators.stays import Stays
from wardline.schema import LABEL
from wardline.sources.stored import CommitLog, KeyedTable
from wardline.sources.workspace import materialize, write_and_read


class FeatureStore:
    """The feature table at ``path``, built incrementally from deliveries numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._commits = CommitLog(spark, path)
        self._table = KeyedTable(self._commits, latest_delivery)

    def apply(
        self,
        delivery_number: int,
        delivery: DataFrame,
        earlier: DataFrame | None = None,
    ) -> None:
        """Upsert features for the patients in ``delivery``; ``earlier`` must include all their previously delivered rows.

        A late-arriving row can shift an onset, so each affected patient is recomputed from their full history.
        A patient who no longer has features gets a tombstone (a row with a null label) that hides the earlier row.
        Applying a delivery is idempotent, even after a partial failure.
        """
        if self._commits.folder(delivery_number):
            return
        if (earlier is None) != (delivery_number == 1):
            raise ValueError("every delivery but the first needs the earlier rows")
        if earlier is None:
            changes = stay_features(Stays.of(delivery)).withColumn(
                "change", lit("inserted")
            )
        else:
            affected_ids = materialize(delivery.select("id").distinct())
            histories = Stays.of(
                write_and_read(
                    earlier.join(affected_ids, "id", "left_semi").unionByName(delivery)
                )
            )
            existing_ids = self.read().select("id", lit("updated").alias("change"))
            changes = (
                affected_ids.join(stay_features(histories), "id", "left")
                .join(existing_ids, "id", "left")
                .withColumn("change", coalesce("change", lit("inserted")))
            )
        self._table.upsert(
            delivery_number, changes.withColumn("delivery", lit(delivery_number))
        )

    def changed_by(self, delivery_number: int) -> DataFrame:
        """Return the rows written by the given delivery, including null-label tombstones for deleted patients."""
        return self._commits.spark.read.parquet(
            self._commits.folder(delivery_number)
        ).where(col("delivery") == delivery_number)

    def read(self) -> DataFrame:
        """Return the current features. ``change`` records the latest delivery's effect: kept, updated or inserted."""
        change_type = when(
            col("delivery") == self._commits.latest(), col("change")
        ).otherwise("kept")
        current_df = (
            self._table.read()
            .where(f"{LABEL} IS NOT NULL")
            .withColumn("change", change_type)
        )
        return current_df.selectExpr("id", "change", "* EXCEPT (id, change, delivery)")


def latest_delivery(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("id")
        .agg(max_by(struct("*"), "delivery").alias("latest"))
        .select("latest.*")
    )
