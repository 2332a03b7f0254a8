"""URL filter: lists of rules first, and gradient-boosted trees for the URLs that no rule names."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm.tables import ASCII_UPPER, read_table, sampled
from client_marts.session import shared_dir

#: (verdict, host, path): the longest rule that fits a URL decides.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Words of a host name that label a URL as unwanted where no labels are given.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam")
#: URLs that the trees are learned from, about.
TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 4
#: Sampled URLs in a leaf at least, so that single unwanted hosts without a listed word aren't learned as wanted.
LEAF_ROWS = 10
FEATURES = ("length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters",
            "suffix_length", "suffix_share")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, ASCII_UPPER, ASCII_UPPER.lower()), path


def ruled(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``urls`` (url) with host, path, the longest rule that fits and its verdict, null without one."""
    host, path = url_parts(F.col("url"))
    parted = urls.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == domain) | F.col("host").endswith("." + domain)) & F.col("path").startswith(start)
        rule = F.when(fits, domain + start).otherwise(rule)
        verdict = F.when(fits, kind).otherwise(verdict)
    return parted.withColumns({"rule": rule, "listed": verdict})


def lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that need no statistics, and the host's suffix."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    n = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    suffix = F.substring_index(host, ".", -1)
    return urls.withColumns({
        "suffix": suffix, "length": F.length(url), "host_length": F.length(host),
        "depth": F.size(F.array_remove(F.split(path, "/"), "")), "labels": F.size(F.split(host, r"\.")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / n,
        "hyphens": F.length(F.regexp_replace(host, "[^-]", "")), "entropy": entropy,
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")), "suffix_length": F.length(suffix)})


def judged(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, rows: int = TRAINING_ROWS,
           unwanted: Column | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``urls`` (page_id, url).

    ``unwanted`` is the boolean label of each row of ``urls``; a row where it is null teaches nothing.
    Without it, the URLs with an ``UNWANTED`` word in their host are labelled as unwanted.  That is a
    stand-in: the trees then learn what such hosts look like, not what people reported.

    The trees learn from about ``rows`` URLs, chosen by a hash; what share of a suffix is unwanted is
    counted over all labelled rows.  They see lexical features only, so they also find hosts with other
    words.  If there is but one label, that is the verdict wherever no rule fits; without any label, every
    such URL is allowed.  An empty table gives an empty table.
    """
    given = F.lit(None) if unwanted is None else unwanted
    listed = lexical(ruled(urls.select("page_id", "url", given.cast("double").alias("label")), rules))
    if unwanted is None:
        listed = listed.withColumn("label", F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, UNWANTED))).cast("double"))
    labelled = listed.where("label is not null")
    # Stored, so that Spark knows the size of the table and sends it to every executor only if it is small.
    folder = shared_dir(urls.sparkSession, "url_suffixes", uuid.uuid4().hex)
    labelled.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).write.parquet(folder)
    suffixes = urls.sparkSession.read.parquet(folder)
    total, blocked = (x or 0 for x in suffixes.agg(F.sum("n"), F.sum("blocked")).first())
    smoothed = lambda n, some: (some + 0.5) / (n + 1)
    shares = suffixes.select("suffix", smoothed(F.col("n"), F.col("blocked")).alias("suffix_share"))
    sample = labelled.where(sampled(min(1.0, rows / max(1, total)), "page_id", "url")).dropDuplicates(["page_id", "url"])
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    full = lambda df: vector.transform(df.join(shares, "suffix", "left").fillna(smoothed(total, blocked), ["suffix_share"]))
    if 0 < blocked < total:
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=LEAF_ROWS, seed=7).fit(full(sample).select("features", "label"))
        scored = model.transform(full(listed)).withColumn("chance", vector_to_array("probability")[1])
    else:
        scored = listed.withColumn("chance", F.lit(1.0 if blocked else 0.0))
    learned = F.when(F.col("chance") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("listed", learned).alias("verdict"), "chance")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    return judged(read_table(spark, data_dir, "pages"))
