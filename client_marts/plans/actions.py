"""What to do next: triggers for client advisers, products to offer and campaigns to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from client_marts.functions.expressions import safe_ratio
from client_marts.operators.ordering import positions
from client_marts.operators.periods import at_anchor, revenue_date, split_observations
from client_marts.operators.relational import select_run
from client_marts.operators.windows import period_over_period
from client_marts.plans.clv import clv_cohort_summary
from client_marts.plans.marts import client_period_totals
from client_marts.plans.segments import single_segment_months

HIGH_RISK = 0.5
OFFERS = 3


# --------------------------------------------------------------------------- triggers

def _series(rows: DataFrame, trigger: str, value: str) -> DataFrame:
    """One value per client and date, under the name of the trigger that watches it."""
    held = rows.where(F.col("client_id").isNotNull() & F.col(value).isNotNull())
    return held.select("client_id", "reporting_date", F.lit(trigger).alias("trigger_type"), F.col(value).cast("double").alias("value"))


def _turned(trigger: Column, before: Column, now: Column, high_risk: float) -> Column:
    """Whether a move from one value to the next is an event of its trigger."""
    return (F.when(trigger == "churn_risk", (before < high_risk) & (now >= high_risk))
            .when(trigger == "growth_lost", (before == 1) & (now == 0))
            .otherwise(before != now))


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with all of a key in one partition, dealt over as many as the session asks for.

    A number that is given is kept: small partitions are not joined into a few that fill a task's memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def client_triggers(scores: DataFrame, clv: DataFrame, business_segment: DataFrame, client_revenue: DataFrame,
                    sample_id: int = 1, model_id: int = 2, high_risk: float = HIGH_RISK) -> DataFrame:
    """Months in which a client's churn risk, CLV cohort, business segment or revenue growth turned.

    Each value is compared with the client's value at its preceding date in the same series, whatever the
    gap, so a client's first date never is an event.  ``churn_risk``: the score reached
    ``high_risk``.  ``growth_lost``: revenue no longer grows over 3 periods.  ``cohort_change`` and
    ``segment_change``: the value differs; only actual CLV months count, and only months with a single
    business segment.  Values that are null, and scores outside 0 to 1, are passed over.

    Growth has one value per client and date, in the order that its sums need anyway, so it is compared
    there; only the other series are reduced to one value per date first.
    """
    risk = select_run(scores, sample_id=sample_id, model_id=model_id).where(F.col("score").between(0, 1))
    delivered = (_series(risk, "churn_risk", "score")
                 .unionByName(_series(split_observations(clv)[0], "cohort_change", "micro_segment_id"))
                 .unionByName(_series(single_segment_months(business_segment), "segment_change", "segment")))
    totals = client_period_totals(client_revenue.where(F.col("client_id").isNotNull() & F.col("reporting_date").isNotNull()))
    growth = _series(period_over_period(_dealt(totals, "client_id"), horizons=(3,)), "growth_lost", "flag_3")
    keys = ["client_id", "trigger_type"]
    once = _dealt(delivered, *keys).groupBy(*keys, "reporting_date").agg(F.max("value").alias("value"))

    def moves(series: DataFrame, *by: str) -> DataFrame:
        before = F.lag("value").over(Window.partitionBy(*by).orderBy("reporting_date"))
        return (series.withColumn("from_value", before)
                .where(_turned(F.col("trigger_type"), F.col("from_value"), F.col("value"), high_risk))
                .select("client_id", "reporting_date", "trigger_type", "from_value", F.col("value").alias("to_value")))

    return moves(once, *keys).unionByName(moves(growth, "client_id"))


# --------------------------------------------------------------------------- products

def next_best_product(client_revenue: DataFrame, offers: int = OFFERS) -> DataFrame:
    """The products that a client lacks and that clients with one of its products most often have.

    A product's confidence is the largest share, over the products that the client holds in the latest
    month, of their holders that have it too.  Clients are first reduced to their distinct sets of
    products: shares and offers are worked out once for each set, however many clients hold it.
    """
    rows = at_anchor(client_revenue, revenue_date(client_revenue)).where("client_id is not null and product_id is not null")
    clients = rows.groupBy("client_id").agg(F.array_sort(F.collect_set("product_id")).alias("held"))
    holdings = clients.groupBy("held").agg(F.count("*").alias("clients"))
    pairs = (holdings.select("held", "clients", F.explode("held").alias("has"))
             .select("clients", "has", F.explode("held").alias("product_id"))
             .groupBy("has", "product_id").agg(F.sum("clients").alias("both")))
    holders = pairs.where("has = product_id").select("has", F.col("both").alias("holders"))
    rules = pairs.where("has != product_id").join(holders, "has").select("has", "product_id", safe_ratio("both", "holders").alias("confidence"))
    lacked = (holdings.select("held", F.explode("held").alias("has")).join(rules, "has")
              .where(~F.array_contains("held", F.col("product_id")))
              .groupBy("held", "product_id").agg(F.max("confidence").alias("confidence")))
    best = Window.partitionBy("held").orderBy(F.desc("confidence"), "product_id")
    offered = lacked.withColumn("product_rank", F.row_number().over(best)).where(F.col("product_rank") <= offers)
    return clients.join(offered, "held").select("client_id", "product_rank", "product_id", "confidence")


# --------------------------------------------------------------------------- campaigns

def campaign_clv_gain(transition_matrix: DataFrame, clv: DataFrame) -> DataFrame:
    """The CLV that each campaign is expected to add in each cohort, and the campaigns' order there.

    A client's gain is the change in its chances to reach each cohort, times that cohort's average CLV at
    the last actual month.  Cells without both probabilities, or whose cohort has no average, add nothing.
    ``campaign_rank`` starts at 1 for the largest gain per client; ties go to the smaller campaign.
    """
    cohorts = clv_cohort_summary(clv).where("clv_cohort is not null")
    averages = cohorts.select(F.col("clv_cohort").alias("cohort_to"), "avg_clv")
    change = (F.col("probability_after") - F.col("probability_before")).cast("double")
    gains = (transition_matrix.join(averages, "cohort_to", "left").groupBy("campaign_id", "cohort_from")
             .agg(F.coalesce(F.sum(change * F.col("avg_clv")), F.lit(0.0)).alias("gain_per_client")))
    sizes = cohorts.select(F.col("clv_cohort").alias("cohort_from"), "clients")
    valued = gains.join(sizes, "cohort_from", "left").withColumn("clients", F.coalesce("clients", F.lit(0).cast("long")))
    ranked = positions(valued, ["cohort_from"], [F.desc("gain_per_client"), F.asc("campaign_id")], "campaign_rank")
    return ranked.select("campaign_id", "cohort_from", "clients", "gain_per_client",
                         (F.col("clients") * F.col("gain_per_client")).alias("total_gain"), F.col("campaign_rank").cast("int").alias("campaign_rank"))
