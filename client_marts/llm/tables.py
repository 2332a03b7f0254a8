"""Access to the text tables and expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Hash classes of ids; the last named one is held out from every training.
ID_CLASSES, HELD_OUT_CLASS = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; texts without other letters take the fast path."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())))


def sampled(share: Column | float, *columns: str) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, decided by a hash of ``columns``.

    The whole range of the hash is used, so a share may be as small as one row in 10^15.
    """
    return F.xxhash64(*columns) / F.lit(2.0**64) + 0.5 <= share


def held_out(row_id: Column) -> Column:
    """Whether a row is kept from training: decided by its id alone. A null id is trainable."""
    remainder = F.crc32(row_id.cast("string").cast("binary")) % ID_CLASSES
    return F.coalesce(remainder == HELD_OUT_CLASS, F.lit(False))
