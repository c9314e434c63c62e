"""A corpus mix that gives each source its target number of words.

A document may belong to several sources. Documents are summed up by membership
pattern, the set of their sources, and a min-cost flow decides how many words
each pattern gives to which source. Every further use of the same words costs
more than the one before, so repeats are spread as evenly as the targets allow.
Within a pattern, documents are then chosen in an order seeded by their hash.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import stored

#: Documents per bin, on average; the last bin of a pattern is filled one by one.
DOCUMENTS_PER_BIN = 1000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Mapping[str | None, int], weights: Sequence[float], share: float, repeats: int) -> dict:
    """Split ``share`` times all words over the sources.

    Sources, sorted by code point with NULL last, take the weights in turn. No
    source gets more than ``repeats`` times its size; what exceeds that goes
    to the others by their weights.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    result, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in order if s in open_)
        full = {s for s in open_ if unit * weight[s] > repeats * sizes[s]}
        if not full:
            return result | {s: unit * weight[s] for s in open_}
        for s in order:
            if s in full:
                result[s] = float(repeats * sizes[s])
                left -= result[s]
        open_ -= full
    return result


def route(
    patterns: Mapping[str, tuple[int, Sequence[str | None]]], quotas: Mapping[str | None, float], repeats: int
) -> dict[str, int]:
    """How many words each pattern gives, by a min-cost flow from patterns,
    known by name with their words and sources, to the sources' quotas. The ``r``-th use of a pattern's words costs
    ``r - 1`` per word."""
    ends: list[int] = []  # of each arc; arc i and arc i ^ 1 are each other's reverse
    room: list[int] = []
    cost: list[int] = []
    out: dict[int, list[int]] = {}
    number = {name: i for i, name in enumerate(["start", "end", *(("pattern", p) for p in patterns), *(("source", s) for s in quotas)])}

    def arc(a, b, capacity: int, price: int) -> int:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            out.setdefault(number[x], []).append(len(ends))
            ends.append(number[y])
            room.append(c)
            cost.append(p)
        return len(ends) - 2

    uses = {}
    for name, (size, sources) in patterns.items():
        uses[name] = [arc("start", ("pattern", name), size, r) for r in range(repeats)]
        for source in sources:
            arc(("pattern", name), ("source", source), repeats * size, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", round(quota), 0)

    while True:  # the cheapest way with room left, until there is none
        price, came, queue = {0: 0}, {}, deque([0])
        while queue:
            at = queue.popleft()
            for i in out.get(at, ()):
                if room[i] and price[at] + cost[i] < price.get(ends[i], float("inf")):
                    price[ends[i]], came[ends[i]] = price[at] + cost[i], i
                    queue.append(ends[i])
        if 1 not in came:
            return {p: sum(room[i ^ 1] for i in arcs) for p, arcs in uses.items()}
        way, at = [], 1
        while at:
            way.append(came[at])
            at = ends[came[at] ^ 1]
        flow = min(room[i] for i in way)
        for i in way:
            room[i] -= flow
            room[i ^ 1] += flow


def _filled(repeats: int):
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        """In seeded order, one more use of each document that still fits, and then
        further ones, up to ``repeats`` in all."""
        rows = rows.sort_values(["order", "doc_id", "size"])
        left, sizes, copies = int(rows["left"].iloc[0]), rows["size"].tolist(), rows["copies"].tolist()
        for uses in range(copies[0] + 1, repeats + 1):
            for i, size in enumerate(sizes):
                if size <= left and copies[i] == uses - 1:
                    copies[i] = uses
                    left -= size
        return rows.assign(copies=copies)[["doc_id", "order", "size", "pattern", "copies"]]

    return fill


def mix(documents: DataFrame, quotas: Mapping[str | None, float], repeats: int = 2) -> DataFrame:
    """``(doc_id, order, size, sources, copies)``: how often the mix takes each row of
    ``documents`` (``doc_id``, ``size`` in words, ``sources``, an array, and
    ``order``, a hash that seeds the choice).

    Each source's words come within its last unchosen document of its quota, if
    its documents suffice with ``repeats`` uses each. Documents without words
    count as fitting. Rows without sources, or with sources that have no quota,
    are never taken. Only one row per membership pattern reaches the driver.
    """
    spark = documents.sparkSession
    pattern = F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("s")))
    rows = stored(documents.select("doc_id", "size", pattern.alias("pattern"), "order"), "sizes")
    sums = rows.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()
    members = {r.pattern: [s for s in json.loads(r.pattern).get("s") or () if s in quotas] for r in sums}
    given = route({r.pattern: (r.size, members[r.pattern]) for r in sums}, quotas, repeats)
    plan = []
    for r in sums:
        rounds, rest = divmod(given[r.pattern], r.size) if r.size else (0, 0)
        plan.append((r.pattern, max(1, r.n // DOCUMENTS_PER_BIN), int(rounds), int(rest)))
    plan = F.broadcast(spark.createDataFrame(plan, "pattern string, bins long, rounds int, rest long"))

    binned = rows.join(plan, "pattern").withColumn("bin", F.pmod("order", "bins"))
    bins = binned.groupBy("pattern", "bin").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
    up_to = F.sum("size").over(Window.partitionBy("pattern").orderBy("bin"))
    # The first bin that no longer fits as a whole, and what is left for it.
    last = bins.withColumn("sum", up_to).where("sum > rest").groupBy("pattern")
    last = last.agg(F.min(F.struct("bin", (F.col("rest") - F.col("sum") + F.col("size")).alias("left"))).alias("last"))
    placed = binned.join(F.broadcast(last.select("pattern", "last.*").withColumnRenamed("bin", "edge")), "pattern", "left")
    below = F.coalesce(F.col("bin") < F.col("edge"), F.col("rest") > 0)
    whole = placed.where("edge IS NULL OR bin != edge").select(
        "doc_id", "order", "size", "pattern", (F.col("rounds") + below.cast("int")).alias("copies")
    )
    edge = placed.where("bin = edge").select("doc_id", "size", "pattern", "order", "left", F.col("rounds").alias("copies"))
    filled = edge.groupBy("pattern").applyInPandas(_filled(repeats), whole.schema)
    sources = F.from_json("pattern", "s array<string>")["s"]
    return whole.unionByName(filled).select("doc_id", "order", "size", sources.alias("sources"), "copies")
