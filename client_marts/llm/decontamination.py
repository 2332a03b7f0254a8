"""Benchmark decontamination as a prefix-filtered set join, in DataFrame operations only.

Benchmark items are cut into windows of consecutive words, and each window is the set of its short
word shingles.  A text that contains the window contains all of them, so one shingle is a sufficient
prefix; the rarest in the corpus gives the fewest candidates.  A shingle's offset in its window fixes
where the window would lie in the text, which bounds position and length before the words themselves
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from client_marts.llm.tables import ascii_lower, read_table
from client_marts.session import checkpointed

#: Everything but digits, letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS, SHINGLE_WORDS = 13, 3
#: Slots of the filter that is sent to every executor: at most so many rows of one number.
FILTER_SLOTS = 2**20


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _shingle(sequence: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(sequence, at + k) for k in range(width)])


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item, window, n): every run of ``window`` words of an item, or a shorter item's words."""
    listed = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
    n = F.least(F.lit(window), F.size("w"))
    starts = F.sequence(F.lit(1), F.size("w") - n + 1)
    return (listed.where(F.size("w") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, n))).alias("window"))
            .distinct().withColumn("n", F.size("window")))


def _positions(docs: DataFrame, widths: list[int], wanted: DataFrame, window: int) -> DataFrame:
    """Places in the texts whose shingle is one of ``wanted`` (key), with the words around them."""
    placed = (docs.select(F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
              .select("text_key", "w", F.posexplode("w").alias("at", "word")))
    keys = [_shingle(F.col("w"), F.col("at"), width) for width in widths]
    placed = placed.withColumn("key", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))
    slots = wanted.select(F.pmod("key", F.lit(FILTER_SLOTS)).alias("slot")).distinct()
    first = F.greatest(F.col("at") - window + 1, F.lit(0))
    return (placed.join(F.broadcast(slots), F.pmod("key", F.lit(FILTER_SLOTS)) == F.col("slot"), "left_semi")
            .select("text_key", "key", "at", first.alias("first"),
                    F.slice("w", first + 1, F.lit(2 * window - 1)).alias("around")))


def contained_windows(docs: DataFrame, windows: DataFrame, window: int = WINDOW_WORDS,
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(text_key, window, start, n) wherever a text of ``docs`` contains one of ``windows``."""
    distinct = windows.select("window", "n").distinct()
    widths = sorted(r[0] for r in distinct.select(F.least("n", F.lit(shingle))).distinct().collect())
    if not widths:
        widths = [shingle]
    parts = [distinct.where(F.least("n", F.lit(shingle)) == width)
             .select("window", "n", F.explode(F.sequence(F.lit(0), F.col("n") - width)).alias("offset"))
             .withColumn("key", _shingle(F.col("window"), F.col("offset"), width)) for width in widths]
    tokens = parts[0]
    for part in parts[1:]:
        tokens = tokens.unionByName(part)
    counts = _positions(docs, widths, tokens, window).groupBy("key").agg(F.count("*").alias("frequency"))
    # Written once: the corpus is read for the counts, and once more for the candidates.
    prefixes = checkpointed(tokens.join(counts, "key").groupBy("window", "n")
                            .agg(F.min(F.struct("frequency", "key", "offset")).alias("rarest"))
                            .select("window", "n", "rarest.key", "rarest.offset"))
    start = F.col("at") - F.col("offset")
    return (_positions(docs, widths, prefixes, window).join(prefixes, "key")
            .where((start >= 0) & (start - F.col("first") + F.col("n") <= F.size("around")))
            .where(F.slice("around", start - F.col("first") + 1, F.col("n")) == F.col("window"))
            .select("text_key", "window", start.alias("start"), "n").distinct())


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(text_key, n_hit, items) of every text of ``docs`` that shares a window with ``items``.

    ``text_key`` is xxhash64 of the text; n_hit counts its words inside any shared window; items lists
    the item ids as sorted strings.  Texts without a shared window, null and empty ones have no row.
    Items without words match nothing; an item without an id counts for hits but is not listed.
    """
    windows = item_windows(items, window)
    found = checkpointed(contained_windows(docs, windows, window))
    before = Window.partitionBy("text_key").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    hits = (found.select("text_key", "start", "n").distinct()
            .withColumn("seen", F.coalesce(F.max(end).over(before), F.lit(0)))
            .groupBy("text_key").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "seen"))).alias("n_hit")))
    sources = (found.select("text_key", "window").distinct().join(windows, "window")
               .groupBy("text_key").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return hits.join(sources, "text_key")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether at least a twentieth of a text's words is shared."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contaminated_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(text_key) of the texts of ``docs`` that count as contaminated by ``items``."""
    found = contamination(docs, items).select("text_key", "n_hit")
    return (docs.select(F.xxhash64("text").alias("text_key"), "text").join(found, "text_key")
            .where(is_contaminated(F.col("n_hit"), F.size(words(F.col("text"))))).select("text_key").distinct())


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in each document, and whether it counts as contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.size(words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sized.join(found, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))
