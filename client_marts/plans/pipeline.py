"""The monthly run: build the nine marts and publish them as one release."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from client_marts.functions.expressions import DEFAULT_MARGIN
from client_marts.plans import marts
from client_marts.session import checkpointed
from client_marts.sources.sinks import JdbcTableStore, ReleaseStore, table_counts

MART_NAMES = ["growth_flags", "cohort_transitions", "churn_scores", "churn_flags", "product_revenue",
              "clv_timeline", "client_snapshot", "cohort_avg_revenue", "cohort_avg_clv"]


def build_marts(inputs: Mapping[str, DataFrame], sample_id: int = 1, seg_id: int = 1, model_id: int = 2,
                margin: Decimal = DEFAULT_MARGIN, timeline: DataFrame | None = None,
                products: list | None = None) -> dict[str, DataFrame]:
    """The nine marts for one set of run ids, as lazy DataFrames.

    ``timeline`` may pass an already computed CLV timeline, which three marts
    share, and ``products`` the snapshot's indicator columns.
    """
    revenue = inputs["client_revenue"]
    if timeline is None:
        timeline = marts.clv_timeline(inputs["clv_projection"], inputs["business_segment"],
                                      inputs["segmentation"], seg_id=seg_id)
    return {
        "growth_flags": marts.growth_flags(revenue),
        "cohort_transitions": marts.cohort_transitions(inputs["transition_matrix"]),
        "churn_scores": marts.churn_scores(inputs["scores"], sample_id, model_id),
        "churn_flags": marts.churn_flags(inputs["scores"], sample_id, model_id),
        "product_revenue": marts.product_revenue(revenue, inputs["product_dict"], margin),
        "clv_timeline": timeline,
        "client_snapshot": marts.client_snapshot(
            inputs["clv_projection"], inputs["business_segment"], inputs["segmentation"],
            inputs["client_address"], revenue, seg_id=seg_id, products=products),
        "cohort_avg_revenue": marts.cohort_avg_revenue(timeline, revenue),
        "cohort_avg_clv": marts.cohort_avg_clv(timeline, revenue),
    }


# Independent Spark jobs submitted at once from driver threads; each is small,
# so running several together keeps the executors busy.
CONCURRENT_JOBS = 4


def _run_all(tasks: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def publish_marts(spark: SparkSession, inputs: Mapping[str, DataFrame], store: ReleaseStore, sample_id: int = 1,
                  seg_id: int = 1, model_id: int = 2, margin: Decimal = DEFAULT_MARGIN,
                  database: JdbcTableStore | None = None) -> DataFrame:
    """Write the nine marts as one release of ``store`` and return the row count read back from each.

    Every mart is written once.  All nine take effect together when the last is complete, so a run that fails
    leaves the previous release in place.  The CLV timeline is written first, because both cohort averages
    read it.  With a ``database`` its tables are then replaced from the finished release, and counted.
    """
    release = store.draft()
    timeline = marts.clv_timeline(inputs["clv_projection"], inputs["business_segment"], inputs["segmentation"],
                                  seg_id=seg_id)
    shared = _run_all({"timeline": lambda: release.write("clv_timeline", timeline),
                       "products": lambda: marts.product_columns(inputs["client_revenue"])})
    built = build_marts(inputs, sample_id, seg_id, model_id, margin, timeline=shared["timeline"],
                        products=shared["products"])
    written = _run_all({name: (lambda name=name, df=df: release.write(name, df))
                        for name, df in built.items() if name != "clv_timeline"})
    written["clv_timeline"] = shared["timeline"]
    release.publish()
    if database:
        _run_all({name: (lambda name=name, df=df: database.replace(name, df)) for name, df in written.items()})
        written = {name: database.read(name) for name in written}
    return table_counts({name: written[name] for name in MART_NAMES})


def replace_twice_and_read(df: DataFrame, store, name: str) -> DataFrame:
    """Write ``df`` to table ``name`` twice in replace mode and read the table back."""
    staged = checkpointed(df)
    store.replace(name, staged)
    store.replace(name, staged)
    return store.read(name)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Name DataFrames as session views so analysts can query them with SQL text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
