"""Reading the inputs from their locations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.sources.schema import INPUT_TABLES, conform


def input_location(data_dir: str, table: str, locations: Mapping[str, str] | None = None) -> str:
    """Where ``table`` lives: an explicit location, else ``<data_dir>/<table>.parquet``."""
    if locations and table in locations:
        return locations[table]
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str,
               locations: Mapping[str, str] | None = None, keep_extra: bool = False) -> DataFrame:
    """Read one input table as Parquet and conform it to its declared schema."""
    df = spark.read.parquet(input_location(data_dir, table, locations))
    return conform(df, table, keep_extra)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether a table is stored as a folder of part files, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def read_inputs(spark: SparkSession, data_dir: str, tables: Iterable[str] = INPUT_TABLES,
                locations: Mapping[str, str] | None = None, keep_extra: bool = False) -> dict[str, DataFrame]:
    """Read and check several inputs; every schema is checked before any job runs."""
    return {t: read_input(spark, data_dir, t, locations, keep_extra) for t in tables}


def input_sizes(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """One row per input with its row count, computed as one Spark job.

    Each count is a global aggregate over its own scan; the union lets Spark run
    all scans in a single job instead of one driver round trip per table.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in inputs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
