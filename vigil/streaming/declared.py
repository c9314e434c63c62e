"""All declared freshness and uniqueness checks of one table, kept current while
its rows arrive.

One stream serves every check. It stores what the checks need of each row, a few
bytes for each key list, and for each check the number of rows, of repeated keys
and the newest date. New keys are looked up among the stored ones, so no key has
to stay in memory between rounds. Rounds follow each other:
each reads what has arrived since the last one, judges all checks by its own
clock and appends the verdicts to the results history. So freshness is judged,
and turns bad, also while nothing arrives.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import KO, OK, as_timestamp, freshness_verdict, passes, sla_floor
from vigil.operators.freshness import FreshnessCase
from vigil.operators.keys import CASE, KEY, KeyCase, key_digest
from vigil.session import now_utc
from vigil.sources.stores import MICRO_BATCH, BatchSink
from vigil.streaming.monitors import StreamRun, _start, latest

_SUMS = T.StructType(
    [
        T.StructField(CASE, T.IntegerType()),
        T.StructField("max_date", T.TimestampType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("total_rows", T.LongType()),
    ]
)


def _parts(stream: DataFrame, cases: Sequence[KeyCase | FreshnessCase]) -> tuple[dict[str, Column], list[tuple[str, str]]]:
    """What the cases need of a row, each part once: if it passes a filter, and a
    date or the digest of a key. With them, the names of each case's two parts."""
    names, parts, used = {}, {}, []
    for case in cases:
        dated = isinstance(case, FreshnessCase)
        text = case.column if dated else case.keys
        passing = names.setdefault(("passes", case.where), f"passes_{len(names)}")
        value = names.setdefault((dated, text), f"{'date' if dated else KEY}_{len(names)}")
        if passing not in parts:
            parts[passing] = passes(case.where)
        if value not in parts:
            parts[value] = as_timestamp(text) if dated else key_digest(stream, text)
        used.append((passing, value))
    return parts, used


def _new_repeats(new: DataFrame, earlier: DataFrame | None, key: str, filters: dict[int, str]) -> DataFrame:
    """``(case, duplicate_keys)``: how many keys repeat since the ``new`` rows came.
    ``filters`` has the filter column of each case with this key."""
    taking_part = reduce(or_, (F.col(passing) for passing in filters.values()))

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(*[F.count_if(F.col(passing)).alias(f"{name}_{i}") for i, passing in filters.items()])

    new = new.where(taking_part)
    found = counts(new, "new")
    if earlier is not None:
        met_again = earlier.where(taking_part).join(new.select(key), key, "left_semi")
        found = found.join(counts(met_again, "old"), key, "left")
    repeats = []
    for i in filters:
        old = F.lit(0) if earlier is None else F.coalesce(f"old_{i}", F.lit(0))
        repeated = F.count_if((old < 2) & (old + F.col(f"new_{i}") > 1))
        repeats.append(F.struct(F.lit(i).alias(CASE), repeated.alias("duplicate_keys")))
    return found.agg(F.array(*repeats).alias("repeats")).select(F.inline("repeats"))


def follow_cases(stream: DataFrame, cases: Sequence[KeyCase | FreshnessCase], run: StreamRun) -> DataFrame:
    """``(case, max_date, duplicate_keys, total_rows)`` of each case over all rows
    that have arrived. Continues from the checkpoint, and counts no row twice."""
    spark = stream.sparkSession
    sums, arrived = BatchSink(spark, f"{run.output}/sums"), BatchSink(spark, f"{run.output}/rows")
    parts, used = _parts(stream, cases)
    narrow = stream.select(*[value.alias(name) for name, value in parts.items()])
    by_key: dict[str, dict[int, str]] = {}
    for i, (passing, value) in enumerate(used):
        if isinstance(cases[i], KeyCase):
            by_key.setdefault(value, {})[i] = passing

    def each(batch: DataFrame, batch_id: int) -> None:
        if sums.is_committed(batch_id):
            return
        arrived.write(batch, batch_id)
        new = spark.read.schema(narrow.schema).parquet(arrived.path_of(batch_id))
        last = sums.latest_before(batch_id)
        earlier = None if last is None else arrived.read(narrow.schema).where(F.col(MICRO_BATCH) < batch_id)
        totals = []
        for i, (passing, value) in enumerate(used):
            date = F.max(F.when(F.col(passing), F.col(value))) if isinstance(cases[i], FreshnessCase) else F.lit(None).cast("timestamp")
            totals.append(F.struct(F.lit(i).alias(CASE), date.alias("max_date"), F.count_if(F.col(passing)).alias("total_rows")))
        added = new.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))
        for key, filters in by_key.items():
            added = added.unionByName(_new_repeats(new, earlier, key, filters), allowMissingColumns=True)
        if last is not None:
            added = added.unionByName(spark.read.schema(_SUMS).parquet(sums.path_of(last)), allowMissingColumns=True)
        numbers = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("duplicate_keys", "total_rows")]
        added = added.groupBy(CASE).agg(F.max("max_date").alias("max_date"), *numbers)
        sums.write(added.select(*_SUMS.fieldNames()).coalesce(1), batch_id)

    _start(narrow.writeStream.outputMode("append").foreachBatch(each), run)
    return latest(sums, _SUMS)


def judge_cases(sums: DataFrame, cases: Sequence[KeyCase | FreshnessCase], clock: datetime) -> DataFrame:
    """``(case, result, max_date, duplicate_keys, total_rows)`` for every case, also
    for those that no row has reached."""
    slas = [(i, case.sla_minutes if isinstance(case, FreshnessCase) else None) for i, case in enumerate(cases)]
    known = sums.sparkSession.createDataFrame(slas, f"{CASE} int, sla long").join(sums, CASE, "left")
    dated, repeated = F.col("sla").isNotNull(), F.coalesce("duplicate_keys", F.lit(0))
    unique = F.when(repeated == 0, OK).otherwise(KO)
    return known.select(
        CASE, F.when(dated, freshness_verdict(F.col("max_date"), sla_floor(clock, F.col("sla")))).otherwise(unique).alias("result"),
        "max_date", F.when(~dated, repeated).alias("duplicate_keys"), F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
    )


def monitor_cases(
    stream: DataFrame, cases: Sequence[KeyCase | FreshnessCase], run: StreamRun, publish, as_of: datetime | None = None,
    rounds: int | None = 1, pause_seconds: float = 60,
) -> DataFrame:
    """Judge all cases in ``rounds`` rounds, without end if None, with a pause after
    each but the last. ``publish(verdicts, clock)`` stores the verdicts of a round.
    Returns those of the last one; its clock is ``as_of`` or the current time."""
    while True:
        sums = follow_cases(stream, cases, run)
        clock = as_of or now_utc()
        verdicts = judge_cases(sums, cases, clock)
        publish(verdicts, clock)
        rounds = rounds and rounds - 1
        if rounds == 0:
            return verdicts
        time.sleep(pause_seconds)
