"""Stores of named tables: replace a table with a DataFrame and read it back.

Parquet tables lie under a root that every executor sees, such as the session's warehouse.  Their names
point to folders that are written once and never changed, so a table is replaced by pointing its name to a
new folder and whoever still reads the old one is not disturbed.  Removing folders that no one reads any
more is left to the owner of the root.  A JDBC database replaces its tables in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Release:
    """Tables of a ``ReleaseStore`` that are written one by one and take effect together."""

    def __init__(self, store: ReleaseStore):
        self.store = store
        self.folder = f"{store.root}/{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return what was stored; others see it once the release is published."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.paths[name] = path
        return self.store.spark.read.parquet(path)

    def publish(self) -> None:
        """Point the names of all tables written so far to them, in one step."""
        number = (self.store.releases().agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, name, path) for name, path in self.paths.items()]
        self.store.spark.createDataFrame(rows, ReleaseStore.ENTRY).coalesce(1).write.parquet(
            f"{self.store.manifest}/{uuid.uuid4().hex}")


class ReleaseStore:
    """Parquet tables under ``root``, found through a list of releases.

    The list grows by one folder for each release, so that jobs which publish at the same time do not share
    the folder in which Spark commits its files.  A run that stops before its entry is complete leaves every
    name as it was.  A release needs not hold all tables: the others keep their latest version.
    """

    ENTRY = "number int, name string, path string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = f"{self.root}/releases"

    def releases(self) -> DataFrame:
        """(number, name, path) of every table of every release."""
        try:
            return self.spark.read.schema(self.ENTRY).option("recursiveFileLookup", True).parquet(self.manifest)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.ENTRY)

    def draft(self) -> Release:
        return Release(self)

    def replace(self, name: str, df: DataFrame) -> None:
        release = self.draft()
        release.write(name, df)
        release.publish()

    def paths(self) -> dict[str, str]:
        """Where the current version of every table lies."""
        latest = self.releases().groupBy("name").agg(F.max(F.struct("number", "path")).alias("latest"))
        return {row["name"]: row.latest.path for row in latest.collect()}

    def read(self, name: str) -> DataFrame:
        """The current version of a table; a later release doesn't change the returned DataFrame."""
        return self.spark.read.parquet(self.paths()[name])


class CatalogTableStore:
    """Tables of a database in the session's catalog, stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def replace(self, name: str, df: DataFrame) -> None:
        path = f"{self.root}/{uuid.uuid4().hex}/{name}"
        df.write.mode("overwrite").option("path", path).saveAsTable(f"`{self.database}`.`{name}`")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")


class JdbcTableStore:
    """Tables in a JDBC database, replaced with Spark's overwrite mode.

    ``options`` are passed to the JDBC writer and reader (driver, user,
    ``batchsize``, ``numPartitions``, ``truncate`` and so on).
    """

    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").jdbc(self.url, name, properties=self.options)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=self.options)


def conform_to(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast ``df``'s columns to the types of ``like`` (databases may widen types)."""
    types = {f.name: f.dataType for f in like.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its number of rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
