"""Document fingerprints from spot signatures.

Running text is full of common words, page furniture and lists are not. Each
run of common words marks a spot, and the content words after it form a chain.
The set of a text's chains is its fingerprint: it changes little when a part of
the text does. Texts are compared by the Jaccard similarity of their sets; a
pair whose set sizes alone rule out the wanted similarity is never compared.

Everything here is a Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import stored

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf aus dem den der des die ein eine im ist mit nicht sich und von zu "
    "au aux avec ce dans du elle en est et il la le les ne pas pour par que qui sur un une "
    "como con de del el las lo los no para por se su una y"
).split()
#: Content words in a chain.
CHAIN = 3


def spot_signatures(text: Column) -> Column:
    """The sorted set of a text's chains, as 64-bit hashes.

    Words are runs of letters and digits, in lower case. A text without a whole
    chain has its word sequence as the only member. NULL, empty and wordless
    texts have an empty set.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    # One anchor at a time: a repeated group would recurse for every word of a long run.
    anchors = F.regexp_replace(F.concat(F.lit(" "), words), rf" (?:{'|'.join(ANCHORS)})(?= |$)", "\u0001")
    spots = F.regexp_replace(anchors, r"\x01+ ?", " \u0001")
    chain = " ".join([r"\x01?[^ \x01]+"] * (CHAIN - 1))
    chains = F.regexp_extract_all(spots, F.lit(rf"\x01(?=([^ \x01]+ {chain}))"), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(c))))
    whole = F.when(words != "", F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return _let(hashes, lambda found: F.when(F.size(found) > 0, found).otherwise(whole))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as a short string; equal sets have equal strings."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), ","), 256)


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two sets, or 0 if their sizes show that it is
    below ``at_least``. Two empty sets are alike."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return (
        F.when(large == 0, 1.0)
        .when((small == 0) | (small < at_least * large), 0.0)
        .otherwise(_let(shared, lambda n: n / (small + large - n)))
    )


def similar_sets(sets: DataFrame, at_least: float) -> DataFrame:
    """Pairs ``(a, b, likeness)`` of different sets in ``sets`` (``id``,
    ``signatures``) with a likeness of at least ``at_least``, which is above 0.

    Sets are partitioned by length, so that a set finds all similar ones of at most
    its own length in its partition and the one below. There, two similar sets
    share one of their rarest signatures: all but the last ``at_least`` of a set.
    Only pairs that do so, at places that leave enough signatures to share, are
    compared. Rows with equal sets are one set, named by the smallest ``id``.
    Empty sets and rows without an ``id`` have no pairs.
    """
    if not 0 < at_least <= 1:
        raise ValueError("the likeness has to be above 0 and at most 1")
    full = sets.where("id IS NOT NULL AND size(signatures) > 0").groupBy("signatures").agg(F.min("id").alias("id"))
    full = stored(full, "signature-sets")
    each = full.select("id", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    # Merged, not broadcast: the signatures grow with the texts.
    common = each.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")).hint("merge")
    ranked = each.join(common, "signature").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "signature"))).alias("ranked")
    )
    placed = ranked.select("id", "n", F.posexplode("ranked").alias("place", "at")).where("at.sets > 1")
    # Rounding must not lose a pair at the limit.
    limit = at_least - 1e-9
    rest = F.col("n") - F.col("place")
    length = F.floor(F.log("n") / -math.log(min(limit, 0.99))).cast("int")
    index = placed.where(rest >= limit * F.col("n")).select(
        F.col("at.signature").alias("signature"), "id", "n", rest.alias("rest"), length.alias("length")
    )
    larger = index.select(
        "signature", F.col("id").alias("other"), F.col("n").alias("m"), F.col("rest").alias("left"),
        F.explode(F.array(F.col("length"), F.col("length") - 1)).alias("length"),
    )
    smaller_first = (F.col("n") < F.col("m")) | (F.col("n") == F.col("m")) & (F.col("id") < F.col("other"))
    shared = F.least("rest", "left")
    pairs = index.join(larger, ["signature", "length"]).where(
        smaller_first & (shared >= limit * (F.col("n") + F.col("m") - shared))
    )
    pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("signatures").alias("x")), "a").join(
        full.select(F.col("id").alias("b"), F.col("signatures").alias("y")), "b"
    )
    found = both.select("a", "b", likeness(F.col("x"), F.col("y"), limit).alias("likeness"))
    return found.where(F.col("likeness") >= limit)


def _number_below(cuts: list[int], value: Column) -> Column:
    """How many of the sorted ``cuts`` are below ``value``: counted in runs of
    cuts first, then within one run."""
    if not cuts:
        return F.lit(0)
    size = math.isqrt(len(cuts)) + 1
    runs = [cuts[i : i + size] for i in range(0, len(cuts), size)]
    literal = "array({})".format(", ".join("array({})".format(", ".join(f"{cut}L" for cut in run)) for run in runs))
    whole = F.size(F.filter(F.expr(literal), lambda run: F.element_at(run, -1) < value))
    last = F.size(F.filter(F.coalesce(F.get(F.expr(literal), whole), F.array().cast("array<bigint>")), lambda cut: cut < value))
    return whole * size + last


def with_next(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with ``next_text``, the text of the
    next row by descending ``doc_id``; the last row is followed by the first.

    Rows are cut by id into ``parts`` ranges of about equal size, each sorted on
    its own, and each range also gets the row that follows it. Rows that repeat
    an id follow each other in the order of their texts. Rows without an id have
    no next text and are nobody's next.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    quantiles = [i / parts for i in range(1, parts)] or [0.5]
    cuts = sorted({*(numbered.agg(F.percentile_approx("doc_id", quantiles, 100 * parts)).first()[0] or ())})
    rows = numbered.withColumn("part", _number_below(cuts, F.col("doc_id")))
    tops = sorted((r.part, r.top) for r in rows.groupBy("part").agg(F.max("doc_id").alias("top")).collect())
    # The first row of each range also ends the range above it; the very first
    # row ends the lowest one.
    above = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    follows = F.broadcast(spark.createDataFrame(above, "doc_id long, above int"))
    both = rows.join(follows, "doc_id", "left").select(
        "doc_id", "text", F.explode(F.array(F.struct("part", F.lit(False).alias("guest")),
                                            F.struct(F.col("above").alias("part"), F.lit(True).alias("guest")))).alias("at")
    )
    order = Window.partitionBy("at.part").orderBy("at.guest", F.desc("doc_id"), "text")
    followed = both.where("at.part IS NOT NULL").withColumn("next_text", F.lead("text").over(order)).where("NOT at.guest")
    alone = documents.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast("string").alias("next_text"))
    return followed.select("doc_id", "text", "next_text").unionByName(alone)
