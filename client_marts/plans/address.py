"""Client addresses: the current address and the validity history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADDRESS_COLUMNS = ["client_id", "state_id", "zip_id", "address_line", "updated_at"]


def _newest(cols) -> F.Column:
    """Greatest struct of ``cols``: later first, then larger values; nulls lowest."""
    return F.max(F.struct(*cols)).alias("best")


def client_address_latest(client_address: DataFrame) -> DataFrame:
    """Each client's most recently updated address row, ties broken by larger values.

    A max over a struct is an aggregate with a map-side partial step, so it
    doubles as the merge of new address rows into the current table: the
    current rows and the changes are simply aggregated together.
    """
    best = client_address.groupBy("client_id").agg(
        _newest(["updated_at", "state_id", "zip_id", "address_line"]))
    return best.select("client_id", "best.state_id", "best.zip_id", "best.address_line", "best.updated_at")


def client_address_history(client_address: DataFrame) -> DataFrame:
    """Address validity intervals per client: one row per distinct update time."""
    per_time = client_address.groupBy("client_id", "updated_at").agg(
        _newest(["state_id", "zip_id", "address_line"]))
    w = Window.partitionBy("client_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return per_time.select(
        "client_id", "best.state_id", "best.zip_id", "best.address_line",
        F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"), nxt.isNull().alias("is_current"))
