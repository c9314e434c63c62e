"""From raw documents to token shards of a clean, deduplicated, balanced corpus.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder with the tables that it may need beside them. It returns
the documents that it keeps, with the columns of ``documents``; the last stage
writes them as token shards and returns each document's place there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import jobs
from vigil.llm.decontamination import benchmark_passages
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.tables import stored
from vigil.llm.token_shards import encode_corpus
from vigil.llm.toxicity import fit_toxicity, toxicity
from vigil.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    weights = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")), weights)
    return scored.where("score < 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Documents
    without an id come after all others, in the order of a hash of their text. Of
    rows that repeat both id and text one stays."""
    late = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    key = F.struct(F.coalesce("doc_id", late).alias("id"), jobs.text_order().alias("order")).alias("key")
    rows = docs.select(key, F.struct("*").alias("row"))
    found = near_duplicates(rows.select(F.col("key.id").alias("doc_id"), F.col("row.text").alias("text")))
    copies = found.where("NOT kept").select(F.col("doc_id").alias("copy")).distinct()
    repeated = stored(rows.groupBy("key").count().where("count > 1").select("key"), "repeated")
    rows = rows.join(copies, F.col("key.id") == F.col("copy"), "left_anti")
    once = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return rows.join(repeated, "key", "left_anti").unionByName(once).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Rows are told apart by a hash of id
    and text, since an id may be missing."""
    keyed = docs.select(jobs.text_order().alias("doc_id"), "text")
    found = stored(benchmark_passages(keyed, read_table(spark, sf_dir, "benchmark")), "leaks")
    leaks = found.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, jobs.text_order() == F.col("leak"), "left_anti")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix uses them: not at all, once or
    twice. Repeats are rows with the same ``doc_id``."""
    return jobs.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, size and checksum of each document's ids in the token shards."""
    return encode_corpus(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", balance_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each result stored before
    the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
