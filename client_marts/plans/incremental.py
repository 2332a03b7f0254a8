"""Tables maintained by merging load batches: totals, current scores, current addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from client_marts.functions.expressions import utc_day
from client_marts.operators.relational import period_totals
from client_marts.operators.windows import TOTAL_TYPE
from client_marts.plans.address import ADDRESS_COLUMNS
from client_marts.session import checkpointed
from client_marts.sources.merged import MergedTable, bucket_part, latest_by_key, month_part
from client_marts.sources.schema import schema_of
from client_marts.sources.sinks import ReleaseStore

TOTALS_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("reporting_date", T.DateType()),
    T.StructField("total_revenue", TOTAL_TYPE),
])
APPLIED_SCHEMA = T.StructType([
    T.StructField("load_day", T.DateType()),
    T.StructField("high", T.LongType()),
    T.StructField("low", T.LongType()),
    T.StructField("copies", T.LongType()),
])
SCORE_COLUMNS = ["client_id", "sample_id", "model_id", "reporting_date", "score", "flag"]


class RevenueTotals:
    """Client-month totals under ``root`` and a ledger of the revenue rows that they hold.

    The ledger keeps two hashes and the number of copies of every row by the UTC day on which it was loaded.  A
    delivery adds only what the ledger lacks of its days, so it makes no difference whether a day arrives
    at once, in parts, in any order or again.  Totals and ledger change together, and only in the reporting
    months and load months that new rows belong to.
    """

    ROW = ["load_day", "high", "low"]

    def __init__(self, spark: SparkSession, root: str):
        self.store = ReleaseStore(spark, root)
        self.totals = MergedTable(self.store, "totals", TOTALS_SCHEMA, month_part("reporting_date"),
                                  lambda stored, rows: period_totals(stored.unionByName(rows), value="total_revenue"))
        self.applied = MergedTable(self.store, "applied", APPLIED_SCHEMA, month_part("load_day"),
                                   lambda stored, rows: stored.unionByName(rows).groupBy(*self.ROW).agg(F.sum("copies").alias("copies")))

    def merge(self, client_revenue: DataFrame) -> int:
        """Add the rows that were not applied before; returns how many there were."""
        columns = sorted(client_revenue.columns)
        delivered = client_revenue.withColumns({
            "load_day": utc_day("loaded_at"), "high": F.xxhash64(*self._marked(columns)), "low": F.xxhash64(F.lit(1), *self._marked(columns))})
        delivered = delivered.groupBy(*self.ROW).agg(F.count("*").alias("delivered"), *[F.min(c).alias(c) for c in ("client_id", "reporting_date", "revenue")])
        known = self.applied.read(self.applied.touched(client_revenue.select(utc_day("loaded_at").alias("load_day"))))
        more = F.col("delivered") - F.coalesce("copies", F.lit(0))
        new = checkpointed(delivered.join(known, self.ROW, "left").withColumn("more", more).where("more > 0"))
        count = new.agg(F.sum("more")).first()[0] or 0
        if count:
            release = self.store.draft()
            self.totals.merge(period_totals(new.withColumn("revenue", F.col("revenue") * F.col("more"))), release)
            self.applied.merge(new.select(*self.ROW, F.col("more").alias("copies")), release)
            release.publish()
        return count

    @staticmethod
    def _marked(columns: list[str]) -> list:
        """The columns, each with a mark for null, which a hash alone passes over."""
        return [c for name in columns for c in (F.col(name), F.col(name).isNull())]

    def read(self) -> DataFrame:
        return self.totals.read()


def scores_table(spark: SparkSession, root: str) -> MergedTable:
    """One current score per client, sample and model; newer months win."""
    schema = T.StructType([schema_of("scores")[c] for c in SCORE_COLUMNS])
    return MergedTable(ReleaseStore(spark, root), "scores", schema, bucket_part("client_id"),
                       latest_by_key(["client_id", "sample_id", "model_id"], ["reporting_date"], SCORE_COLUMNS))


def merge_score_loads(table: MergedTable, scores: DataFrame) -> None:
    """Merge score rows of any months, samples and models into the current-score table."""
    table.merge(scores.select(*SCORE_COLUMNS))


def address_table(spark: SparkSession, root: str) -> MergedTable:
    """The current address per client; later updates win, ties go to larger values."""
    return MergedTable(ReleaseStore(spark, root), "addresses", schema_of("client_address"), bucket_part("client_id"),
                       latest_by_key(["client_id"], ["updated_at", "state_id", "zip_id", "address_line"],
                                     ADDRESS_COLUMNS))


def merge_address_loads(table: MergedTable, client_address: DataFrame) -> None:
    """Merge address rows of any days into the current-address table."""
    table.merge(client_address.select(*ADDRESS_COLUMNS))
