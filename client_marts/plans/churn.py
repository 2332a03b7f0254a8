"""Churn-score analyses: current clients, segment rates, ranking quality, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from client_marts.functions.expressions import exact_mean, safe_ratio
from client_marts.operators.ordering import positions, running_totals
from client_marts.operators.periods import at_anchor, last_actual_date, score_date, split_observations
from client_marts.operators.windows import TOTAL_TYPE
from client_marts.plans.marts import current_client_ids
from client_marts.plans.revenue import revenue_12m

PSI_BINS = 10
PSI_FLOOR = 0.0001


def _run_rows(scores: DataFrame, sample_id: int, model_id: int) -> DataFrame:
    """Distinct score rows of one sample and model."""
    return (scores.where((F.col("sample_id") == F.lit(sample_id)) & (F.col("model_id") == F.lit(model_id)))
            .distinct())


def segments_at(business_segment: DataFrame) -> DataFrame:
    """Distinct non-null business segments per client and month."""
    return (business_segment.where(F.col("business_segment_id").isNotNull())
            .select("client_id", "reporting_date", "business_segment_id").distinct())


def current_clients(scores: DataFrame, sample_id: int = 1) -> DataFrame:
    """Clients scored at ``score_date`` with the sorted list of models that scored them."""
    sample = scores.where(F.col("sample_id") == F.lit(sample_id))
    rows = at_anchor(sample, score_date(scores, sample_id))
    out = rows.groupBy("client_id").agg(F.array_sort(F.collect_set("model_id")).alias("models"))
    return out.select("client_id", "models", F.array_contains("models", 2).alias("has_model_2"))


def churn_rate_by_segment(scores: DataFrame, business_segment: DataFrame, sample_id: int = 1,
                          model_id: int = 2) -> DataFrame:
    """Mean score and observed churn rate per business segment and month."""
    rows = _run_rows(scores, sample_id, model_id).join(
        segments_at(business_segment), ["client_id", "reporting_date"], "left")
    out = rows.groupBy("reporting_date", "business_segment_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg("score").alias("mean_score"),
        F.count("flag").alias("labelled"),
        F.sum("flag").cast("long").alias("churned"))
    return out.select("reporting_date", "business_segment_id", "scored", "mean_score", "labelled",
                      "churned", safe_ratio("churned", "labelled").alias("churn_rate"))


def _labelled(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("score").isNotNull() & F.col("flag").isin(0, 1)).distinct()


def churn_model_auc(scores: DataFrame) -> DataFrame:
    """Exact ROC AUC per sample and model, ties counting one half.

    Rows are first reduced to counts of positives and negatives per distinct
    score.  Walking the scores upwards, each positive beats every negative seen
    so far; the running count of negatives comes from a distributed running
    sum, so no task holds a whole model's scores.
    """
    per_score = _labelled(scores).groupBy("sample_id", "model_id", "score").agg(
        F.count_if(F.col("flag") == 1).alias("pos"), F.count_if(F.col("flag") == 0).alias("neg"))
    walked = running_totals(per_score, ["sample_id", "model_id"], [F.asc("score")],
                            {"neg_upto": F.col("neg")})
    wins = F.col("pos") * (F.col("neg_upto") - F.col("neg")) + F.col("pos") * F.col("neg") / 2.0
    out = walked.groupBy("sample_id", "model_id").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return out.select("sample_id", "model_id", F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"), auc.alias("auc"))


def scored_deciles(scores: DataFrame) -> DataFrame:
    """Distinct labelled rows with their decile within (sample, model), 1 = highest scores."""
    rows = scores.where(F.col("score").isNotNull() & F.col("flag").isNotNull()).distinct()
    ranked = positions(rows, ["sample_id", "model_id"],
                       [F.desc("score"), F.asc("client_id"), F.asc("reporting_date")])
    sizes = rows.groupBy("sample_id", "model_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.join(sizes, ["sample_id", "model_id"])
    decile = (F.floor(F.lit(10) * (F.col("position") - 1) / F.col("_n")) + 1).cast("int")
    return ranked.withColumn("decile", decile)


def churn_score_deciles(scores: DataFrame) -> DataFrame:
    """Lift table: churn rate per score decile against the overall rate."""
    ranked = scored_deciles(scores)
    overall = ranked.groupBy("sample_id", "model_id").agg(exact_mean("flag").alias("_base"))
    out = ranked.groupBy("sample_id", "model_id", "decile").agg(
        F.count(F.lit(1)).alias("rows"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        exact_mean("flag").alias("churn_rate"))
    out = out.join(overall, ["sample_id", "model_id"])
    return out.select("sample_id", "model_id", "decile", "rows", "min_score", "max_score", "churn_rate",
                      safe_ratio("churn_rate", "_base").alias("lift"))


def _bin_shares(counts: DataFrame, dates: DataFrame, date_col: str, total_col: str, name: str) -> DataFrame:
    """Share of each of the ten bins at every date, floored at ``PSI_FLOOR``."""
    grid = dates.select("sample_id", "model_id", F.col(date_col).alias("_d"), F.col(total_col).alias("_t"),
                        F.explode(F.sequence(F.lit(0), F.lit(PSI_BINS - 1))).alias("bin"))
    per_bin = counts.select("sample_id", "model_id", F.col("reporting_date").alias("_d"), "bin", "n")
    joined = grid.join(per_bin, ["sample_id", "model_id", "_d", "bin"], "left")
    share = F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("_t"), F.lit(PSI_FLOOR))
    return joined.select("sample_id", "model_id", F.col("_d").alias(date_col), "bin", share.alias(name))


def score_drift_psi(scores: DataFrame) -> DataFrame:
    """Population stability index of each model's scores against its previous month."""
    rows = scores.where(F.col("score").between(0, 1)).distinct()
    binned = rows.withColumn("bin", F.least(F.floor(F.col("score") * PSI_BINS), F.lit(PSI_BINS - 1)).cast("int"))
    keys = ["sample_id", "model_id", "reporting_date"]
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    prior = Window.partitionBy("sample_id", "model_id").orderBy("reporting_date")
    dates = totals.withColumn("prior_date", F.lag("reporting_date").over(prior))
    current = _bin_shares(counts, dates, "reporting_date", "total", "p")
    previous = _bin_shares(counts, dates, "reporting_date", "total", "q").withColumnRenamed(
        "reporting_date", "prior_date")
    pairs = dates.where(F.col("prior_date").isNotNull()).select(*keys, "prior_date")
    both = (pairs.join(current, keys).join(previous, ["sample_id", "model_id", "prior_date", "bin"]))
    term = (F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))
    return both.groupBy(*keys, "prior_date").agg(F.sum(term).alias("psi"))


def score_model_correlation(scores: DataFrame) -> DataFrame:
    """Pearson correlation of model 1 and model 2 scores on the same client-months."""
    rows = scores.where(F.col("score").isNotNull() & F.col("model_id").isin(1, 2)).distinct()
    paired = (rows.groupBy("sample_id", "reporting_date", "client_id").agg(
        F.max(F.when(F.col("model_id") == 1, F.col("score"))).alias("s1"),
        F.max(F.when(F.col("model_id") == 2, F.col("score"))).alias("s2"))
        .where(F.col("s1").isNotNull() & F.col("s2").isNotNull()))
    out = paired.groupBy("sample_id", "reporting_date").agg(
        F.count(F.lit(1)).alias("clients"), F.covar_pop("s1", "s2").alias("both"),
        (F.stddev_pop("s1") * F.stddev_pop("s2")).alias("spread"),
        ((F.min("s1") < F.max("s1")) & (F.min("s2") < F.max("s2"))).alias("varies"))
    r = F.when(F.col("varies"), F.try_divide("both", "spread"))
    return out.select("sample_id", "reporting_date", "clients", r.alias("correlation"))


def churn_flags_by_cohort(scores: DataFrame, clv: DataFrame, sample_id: int = 1, model_id: int = 2) -> DataFrame:
    """Observed churn rate per CLV cohort and month for labelled clients."""
    rows = _run_rows(scores, sample_id, model_id).where(F.col("flag").isNotNull())
    cohorts = clv.select("client_id", "reporting_date", F.col("micro_segment_id").alias("clv_cohort")).distinct()
    joined = rows.join(cohorts, ["client_id", "reporting_date"], "left")
    out = joined.groupBy("reporting_date", "clv_cohort").agg(
        F.count(F.lit(1)).alias("labelled"), F.sum("flag").cast("long").alias("churned"))
    return out.select("reporting_date", "clv_cohort", "labelled", "churned",
                      safe_ratio("churned", "labelled").alias("churn_rate"))


def client_360(scores: DataFrame, business_segment: DataFrame, clv: DataFrame, client_revenue: DataFrame,
               sample_id: int = 1) -> DataFrame:
    """One profile row per current client: latest model scores, segments, CLV and last-year revenue.

    Every part is an aggregate per client joined on the client id, so the
    profile is one shuffle per part and no part holds more than one row per
    client; the segment list is bounded by the segment catalogue.
    """
    anchor = score_date(scores, sample_id)
    at_date = at_anchor(scores.where(F.col("sample_id") == F.lit(sample_id)), anchor)
    model_scores = at_date.groupBy("client_id").agg(
        *[F.max(F.when(F.col("model_id") == m, F.col("score"))).alias(f"score_m{m}") for m in (1, 2, 3)])
    segs = (segments_at(business_segment).where(F.col("reporting_date") == anchor)
            .groupBy("client_id").agg(F.array_sort(F.collect_set("business_segment_id")).alias("segments")))
    actual = split_observations(clv)[0]
    value = (at_anchor(actual, last_actual_date(clv)).groupBy("client_id")
             .agg(F.max(F.struct("current_clv", "micro_segment_id")).alias("_v")))
    revenue = revenue_12m(client_revenue, keep_null=True)
    out = (current_clients(scores, sample_id).select("client_id")
           .join(model_scores, "client_id", "left").join(segs, "client_id", "left")
           .join(value, "client_id", "left").join(revenue, "client_id", "left"))
    return out.select("client_id", "score_m1", "score_m2", "score_m3",
                      F.coalesce("segments", F.array().cast("array<int>")).alias("segments"),
                      F.col("_v.current_clv").alias("clv"), F.col("_v.micro_segment_id").alias("clv_cohort"),
                      "revenue_12m")


def revenue_at_risk(scores: DataFrame, business_segment: DataFrame, client_revenue: DataFrame,
                    sample_id: int = 1, model_id: int = 2, threshold: float = 0.5) -> DataFrame:
    """Last-year revenue of current clients, and of those with a high churn score, per segment."""
    anchor = score_date(scores, sample_id)
    current = current_client_ids(scores, sample_id)
    high = (at_anchor(scores.where((F.col("sample_id") == F.lit(sample_id)) & (F.col("model_id") == F.lit(model_id))),
                      anchor)
            .groupBy("client_id").agg(F.max((F.col("score") >= F.lit(threshold)).cast("int")).alias("_risk")))
    segs = segments_at(business_segment).where(F.col("reporting_date") == anchor).drop("reporting_date")
    revenue = revenue_12m(client_revenue, keep_null=True)
    rows = (current.join(high, "client_id", "left").join(revenue, "client_id", "left")
            .join(segs, "client_id", "left")
            .withColumns({"_risk": F.coalesce("_risk", F.lit(0)) == 1,
                          "_rev": F.coalesce("revenue_12m", F.lit(0)).cast(TOTAL_TYPE)}))
    return rows.groupBy("business_segment_id").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if("_risk").alias("at_risk_clients"),
        F.sum("_rev").cast(TOTAL_TYPE).alias("revenue_12m"),
        F.coalesce(F.sum(F.when(F.col("_risk"), F.col("_rev"))), F.lit(0)).cast(TOTAL_TYPE).alias("at_risk_revenue"))
