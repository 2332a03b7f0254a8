"""Structured Streaming jobs over the revenue feed.

The feed is read with the file source (new Parquet files are new rows).  Each
job keeps a streaming aggregation in Spark's state store, so late rows update
the totals of old months and no row is dropped for lateness (there is no
watermark).  Every micro-batch emits only the keys it changed (update mode);
``foreachBatch`` merges them into a published table that keeps one row per key
(``sources.merged.MergedTable``): the batch's rows replace the stored rows of
the same keys, and only the reporting months they belong to are rewritten.  A
batch replayed after a restart gives the same table, and so does a run with new
progress over an old table.  Progress
and state live in the checkpoint folder, so a restarted query counts every row
exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from client_marts.operators.windows import TOTAL_TYPE
from client_marts.plans import marts
from client_marts.plans.revenue import is_late
from client_marts.sources.merged import MergedTable, month_part, replace_by_key
from client_marts.sources.schema import conform, schema_of
from client_marts.sources.sinks import ReleaseStore

TOTALS_KEYS = ["client_id", "reporting_date"]


def read_revenue_stream(spark: SparkSession, directory: str, file_pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The revenue feed as a stream of the Parquet files in ``directory`` matching ``file_pattern``."""
    reader = spark.readStream.schema(schema_of("client_revenue")).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(directory), "client_revenue")


def streaming_period_totals(stream: DataFrame) -> DataFrame:
    """Running client-month totals of a revenue stream (null keys are groups too)."""
    return stream.groupBy(*TOTALS_KEYS).agg(F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"))


def streaming_late_rows(stream: DataFrame, lag_days: int = 45) -> DataFrame:
    """Running counts of rows, late rows and late revenue per reporting month."""
    late = is_late(lag_days)
    return (stream.where(F.col("reporting_date").isNotNull()).groupBy("reporting_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, F.col("revenue"))).cast(TOTAL_TYPE).alias("late_revenue")))


def published_table(spark: SparkSession, target: str, aggregate: DataFrame, keys: Sequence[str]) -> MergedTable:
    """The table holding the current value of every key of ``aggregate``."""
    return MergedTable(ReleaseStore(spark, target), "rows", aggregate.schema, month_part("reporting_date"), replace_by_key(keys))


def start_publishing(aggregate: DataFrame, table: MergedTable, checkpoint: str,
                     after_batch: Callable[[DataFrame, int], None] | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start a query that merges ``aggregate``'s changed keys into ``table`` after every micro-batch."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        table.merge(batch)
        if after_batch is not None:
            after_batch(batch, epoch_id)

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def period_totals_stream(spark: SparkSession, directory: str, file_pattern: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the totals stream over every available file and return the published totals."""
    aggregate = streaming_period_totals(read_revenue_stream(spark, directory, file_pattern, max_files_per_trigger))
    table = published_table(spark, target, aggregate, TOTALS_KEYS)
    start_publishing(aggregate, table, checkpoint).awaitTermination()
    return table.read()


def late_rows_stream(spark: SparkSession, directory: str, file_pattern: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the late-rows monitor over every available file and return the published counts."""
    aggregate = streaming_late_rows(read_revenue_stream(spark, directory, file_pattern, max_files_per_trigger))
    table = published_table(spark, target, aggregate, ["reporting_date"])
    start_publishing(aggregate, table, checkpoint).awaitTermination()
    return table.read()


def flags_from_totals(totals: DataFrame) -> DataFrame:
    """Growth flags computed from published client-month totals instead of raw rows."""
    rows = totals.where(F.col("reporting_date").isNotNull()).withColumnRenamed("total_revenue", "revenue")
    return marts.growth_flags(rows)


def growth_flags_stream(spark: SparkSession, directory: str, file_pattern: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the growth-flag mart current from the revenue stream.

    The stream maintains client-month totals in ``<target>/totals``; after
    every micro-batch the flag table ``<target>/flags`` is replaced with flags
    recomputed from those totals (client-month grain, not raw rows), since a
    late row can move both old frames and the latest month itself.
    """
    aggregate = streaming_period_totals(read_revenue_stream(spark, directory, file_pattern, max_files_per_trigger))
    totals = published_table(spark, f"{target}/totals", aggregate, TOTALS_KEYS)
    flags = ReleaseStore(spark, f"{target}/flags")

    def refresh(_batch: DataFrame, _epoch_id: int) -> None:
        flags.replace("growth_flags", flags_from_totals(totals.read()))

    start_publishing(aggregate, totals, checkpoint, after_batch=refresh).awaitTermination()
    return flags.read("growth_flags") if flags.paths() else flags_from_totals(totals.read())
