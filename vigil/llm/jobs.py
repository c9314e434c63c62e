"""The operators applied to the tables of a folder.

Each job takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``pages.parquet`` and
``embeddings.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.clusters import clusters
from vigil.llm.decontamination import benchmark_passages
from vigil.llm.grading import expected_grades, fit_grades
from vigil.llm.language_model import language_scores
from vigil.llm.line_dedup import kept_text, repeated_lines
from vigil.llm.main_text import main_texts
from vigil.llm.mixing import mix, targets, word_count
from vigil.llm.near_duplicates import near_duplicates
from vigil.llm.packing import pack
from vigil.llm.spot_signatures import fingerprint, likeness, spot_signatures, with_next
from vigil.llm.tables import stored
from vigil.llm.token_shards import encode_corpus
from vigil.llm.toxicity import fit_toxicity, held_out, toxicity
from vigil.llm.whitening import whitened
from vigil.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, as read back
    from the shards written for the whole table."""
    return encode_corpus(read_table(spark, tables, "documents"), tokenizer_file())


def _line_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, bitmap in zip(batch.column("text"), batch.column("dropped")):
            kept, n, gone = kept_text((text.as_py() or "").encode(), bitmap.as_py())
            rows.append((n, gone, hashlib.sha256(kept).hexdigest()))
        n, gone, digest = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(digest, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
        )


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document before and after those held by an earlier
    document are dropped, and the SHA-256 of what stays."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    marked = documents.join(repeated_lines(documents), "doc_id", "left")
    return marked.mapInArrow(_line_digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the
    labelled ones; ``held_out`` marks the fifth that was kept from learning."""
    documents, fifth = read_table(spark, tables, "documents"), held_out(5, 0)
    weights = fit_toxicity(documents, read_table(spark, tables, "labels").where(~fifth))
    scored = toxicity(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", fifth.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits
    between the two."""
    return benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


#: Sources take these weights in turn, and together 1.5 times all words; no
#: document is used more than twice.
SOURCE_WEIGHTS, MIX_SHARE, MAX_USES = (5, 2, 1), 1.5, 2


def text_order() -> Column:
    """A hash that seeds the choice between documents."""
    return F.xxhash64("doc_id", "text")


def mixed(documents: DataFrame) -> DataFrame:
    """``mix`` for ``documents`` (``doc_id``, ``text``, ``source``), with each
    row's source size and target."""
    sized = documents.select("doc_id", F.array("source").alias("sources"), word_count().alias("size"), text_order().alias("order"))
    sized = stored(sized, "sized")
    sums = sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()
    sizes = {r.source: r.size for r in sums}
    quotas = targets(sizes, SOURCE_WEIGHTS, MIX_SHARE, MAX_USES)
    rows = [(source, sizes[source], float(quotas[source])) for source in sizes]
    table = documents.sparkSession.createDataFrame(rows, "source string, source_size long, target double")
    chosen = mix(sized, quotas, MAX_USES).withColumn("of", F.col("sources")[0])
    return chosen.join(table, F.col("of").eqNullSafe(F.col("source"))).drop("of", "sources")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents``, each row as often as the mix uses it. Rows that agree in
    id and text are used alike."""
    uses = mixed(documents).where("copies > 0").groupBy("doc_id", "order").agg(F.max("copies").alias("copies"))
    uses = uses.select(F.struct("doc_id", "order").alias("key"), "copies")
    rows = documents.select(F.struct("doc_id", text_order().alias("order")).alias("key"), F.struct("*").alias("row"))
    used = rows.join(uses, rows["key"] == uses["key"])
    return used.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix takes that brings each source
    near its target."""
    return mixed(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_texts(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, in which the start
    of the next document replaces the second half, and how alike they are."""
    followed = with_next(read_table(spark, tables, "documents"))
    text, after = (F.coalesce(c, F.lit("")) for c in ("text", "next_text"))
    n = F.length(text)
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n - half), F.substring(after, F.lit(1), half))
    # Sets are stored, so that each text is read for its signatures once.
    sets = stored(
        followed.select(
            "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
            spot_signatures(text).alias("own"), spot_signatures(edited).alias("edited"),
            spot_signatures(after).alias("next"),
        ),
        "signatures",
    )
    return sets.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of every document under a word-count model and an
    attention model. One seventh of the documents is kept from learning."""
    documents, seventh = read_table(spark, tables, "documents"), held_out(7, 2)
    scores = language_scores(documents, ~seventh, tokenizer_file())
    return scores.select(
        "doc_id", seventh.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_grades(spark: SparkSession, tables: str) -> DataFrame:
    """An expected grade for every document, learned from four fifths of the
    rated ones: 0 for low quality, 1 for good but toxic, 2 for good text.
    ``kept`` marks those that are more likely than not to have the top grade."""
    documents, fifth = read_table(spark, tables, "documents"), held_out(5, 0)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") > 0, 1).when(F.col("quality") > 0, 2)
    ratings = read_table(spark, tables, "labels").where(~fifth).select("doc_id", grade.alias("grade"))
    graded = expected_grades(documents.select("doc_id", "text"), fit_grades(documents, ratings, 3))
    return graded.select(
        "doc_id", fifth.alias("held_out"), "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("kept")
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens."""
    return pack(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of the vectors with 64 entries. A hash of the id picks the
    first centroids."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return clusters(read_table(spark, tables, "embeddings"), order, k=8, rounds=10, size=64)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector along the four components with the most variance."""
    return whitened(read_table(spark, tables, "embeddings"))
