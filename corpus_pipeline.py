"""Cleans and tokenises a corpus of documents in stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept.
``run`` writes every stage's result as Parquet under the shared folder and reads it again, so a stage
starts from stored rows whatever happens to the executors of an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from client_marts.llm import decontamination, language, near_duplicates, repeats, tokens
from client_marts.llm.tables import held_out, read_table
from client_marts.session import shared_dir


#: Bytes of a passage that is cut when it occurs more than once: some fifty short words.
PASSAGE = 256


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a determinable language, and fill in missing language codes.

    Null texts and texts without a letter have none.
    """
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs, model)
    known = found.where(F.col("lang_pred") != language.UNDETERMINED) if model else found
    return known.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(language.UNDETERMINED)))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row for each doc_id."""
    groups = near_duplicates.near_duplicates(docs)
    kept = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur more than once; characters cut in half go as well."""
    cut = repeats.without_repeats(docs, PASSAGE)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = cut.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("text")))
    return changed.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType))
                              .otherwise(F.col("n_chars"))).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of whose words a twentieth or more is shared with benchmark items."""
    bad = decontamination.contaminated_texts(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["text_key"], "left_anti")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of them and of the text they decode to."""
    ranks = tokens.read_ranks()
    return tokens.decode(tokens.encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", decontaminate),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the documents of ``data_dir`` that pass every stage."""
    docs = read_table(spark, data_dir, "documents")
    folder = shared_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
