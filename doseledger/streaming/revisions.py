"""Streaming jobs for spending revisions, which can be late, out of order or duplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doseledger.plans.revisions import (
    SPENDING_KEY,
    REVISION_ORDER,
    get_filed_amounts,
    has_spending_key,
    build_revision_changelog,
    effective_amount,
    filter_valid_revisions,
    get_latest_revisions,
)
from doseledger.schemas import SPENDING_REVISIONS
from doseledger.scratch import materialize
from doseledger.sources.versioned import KeyedTable
from doseledger.streaming.job import StreamJob, build_update_writer


class SpendingUpsert(StreamJob):
    """Upserts the latest revision per spending key. Rows with incomplete keys go to `rejected`."""

    source = SPENDING_REVISIONS

    def __init__(
        self, spark: SparkSession, output_dir: str, max_lateness: str | None = None
    ):
        super().__init__(spark, output_dir, max_lateness)
        self._figures = KeyedTable(spark, f"{output_dir}/figures", SPENDING_KEY)
        self.rejected = KeyedTable(spark, f"{output_dir}/rejected", ["revision_id"])

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        revisions = self.once(
            filter_valid_revisions(stream_df), ["revision_id"], "revised_at"
        )
        latest_revisions = get_latest_revisions(
            revisions, F.count("*").alias("n_revisions")
        ).select(
            *SPENDING_KEY,
            "revision_id",
            "revised_at",
            "withdrawn",
            effective_amount().alias("value"),
            "n_revisions",
        )
        return {
            "figures": build_update_writer(latest_revisions, self._figures.upsert),
            "rejected": build_update_writer(
                stream_df.filter(~has_spending_key()), self.rejected.upsert
            ),
        }

    def result(self) -> DataFrame:
        """Return one row per spending key, including withdrawn figures."""
        return self._figures.read()


class RevisionAlerts(StreamJob):
    """Flags revisions that increase or decrease a value by a factor greater than `max_ratio`.

    A late revision changes the baseline of the next one, so the full history is stored. Each batch
    re-evaluates its keys from their earliest revision in the batch, which may clear an alert.
    """

    source = SPENDING_REVISIONS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        spending: DataFrame,
        max_ratio: float = 2,
    ):
        super().__init__(spark, output_dir)
        self._spending = spending
        self._factor = max_ratio
        self._history = KeyedTable(
            spark,
            f"{output_dir}/history",
            [*SPENDING_KEY, *REVISION_ORDER],
            bucket_by=SPENDING_KEY,
        )
        self._alerts = KeyedTable(spark, f"{output_dir}/alerts", ["revision_id"])

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        filed_amounts = materialize(get_filed_amounts(self._spending))
        writer = build_update_writer(
            filter_valid_revisions(stream_df),
            lambda batch_df: self._judge(batch_df, filed_amounts),
        )
        return {"alerts": writer}

    def _judge(self, batch_df: DataFrame, filed_amounts: DataFrame) -> None:
        self._history.upsert(batch_df)
        affected_keys = batch_df.groupBy(*SPENDING_KEY).agg(
            F.min("revised_at").alias("since")
        )
        history = self._history.read(matching=affected_keys.select(*SPENDING_KEY))
        ratio = F.expr(
            "if(old_value > 0 AND new_value > 0, new_value / old_value, NULL)"
        )
        alert_ratio = F.when(~ratio.between(1 / self._factor, self._factor), ratio)
        self._alerts.upsert(
            build_revision_changelog(history, filed_amounts)
            .join(affected_keys, SPENDING_KEY)
            .filter("revised_at >= since")
            .select(
                "revision_id",
                *SPENDING_KEY,
                "old_value",
                "new_value",
                alert_ratio.alias("ratio"),
            )
        )

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read().filter("ratio IS NOT NULL")


class RevisionSessions(StreamJob):
    """Sessionizes each country's revisions, ending a session after inactivity longer than `gap`.

    Revisions in the same tumbling window (slot) of length `gap` always share a session. The stream
    therefore pre-aggregates by country and slot, which spreads a hot key over many tasks, and the
    slots are then merged into sessions. A country has at most one slot per `gap` of elapsed time.
    """

    source = SPENDING_REVISIONS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_lateness: str | None = None,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, output_dir, max_lateness)
        self._gap_micros = gap // timedelta(microseconds=1)
        self._slots = KeyedTable(spark, f"{output_dir}/slots", ["country_code", "slot"])

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        with_country = stream_df.filter("country_code IS NOT NULL")
        revisions = with_country.select(
            "country_code", "year", "withdrawn", *REVISION_ORDER
        )
        event_micros = F.unix_micros("revised_at")
        slot_start = event_micros - F.pmod(event_micros, F.lit(self._gap_micros))
        slot_stats = (
            self.once(revisions, ["revision_id"], "revised_at")
            .groupBy("country_code", slot_start.alias("slot"))
            .agg(
                F.min("revised_at").alias("first_at"),
                F.max("revised_at").alias("last_at"),
                F.count("*").alias("n_revisions"),
                F.count_if("withdrawn").alias("n_withdrawn"),
                F.min("year").alias("first_year"),
                F.max("year").alias("last_year"),
            )
        )
        return {"slots": build_update_writer(slot_stats, self._slots.upsert)}

    def result(self) -> DataFrame:
        """Return one row per session."""
        country_window = Window.partitionBy("country_code").orderBy("slot")
        idle_micros = F.unix_micros("first_at") - F.unix_micros(
            F.lag("last_at").over(country_window)
        )
        return (
            self._slots.read()
            .withColumn("opens", idle_micros > self._gap_micros)
            .withColumn("session", F.count_if("opens").over(country_window))
            .groupBy("country_code", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_revisions").alias("n_revisions"),
                F.sum("n_withdrawn").alias("n_withdrawn"),
                F.min("first_year").alias("first_year"),
                F.max("last_year").alias("last_year"),
            )
            .drop("session")
        )
