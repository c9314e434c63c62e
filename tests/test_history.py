"""Run-history analytics against brute-force versions, with one hot check."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigil.functions.evidence import current_names
from vigil.functions.windows import CARRIED, SEGMENT, segmented
from vigil.operators import runs as R
from vigil.plans.history import migrated_history
from vigil.sources.partitions import new_table
from vigil.sources.schemas import RESULT_COLUMNS, RESULT_SCHEMA


def made_up_history(spark, n=600, seed=3):
    """Verdict rows made up for the test: one check holds 40% of the runs,
    with repeated appends, NULL results and old-style evidence keys."""
    rnd = random.Random(seed)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        check = "HOT" if rnd.random() < 0.4 else f"C{rnd.randrange(8)}"
        at = start + timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        result = rnd.choice(["OK", "OK", "KO", "ERROR", None])
        total = rnd.choice([100, 101, 99, 100, 5000])
        key = "TOTAL_ROWS" if rnd.random() < 0.5 else "total_rows"
        rows.append((check, "n", "FRESHNESS", result, f'{{"{key}": {total}, "sla_minutes": 5}}', at))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def test_segmented_lag_equals_plain_lag(spark):
    df = made_up_history(spark).select("check_id", "executed_at", "result").distinct()
    df = df.groupBy("check_id", "executed_at").agg(F.max("result").alias("result"))
    seg = segmented(df, ["check_id"], "executed_at", 1, rows_per_segment=7)
    assert seg.where(F.col(CARRIED)).count() > 0
    w = Window.partitionBy("check_id", SEGMENT).orderBy("executed_at")
    got = seg.select("check_id", "executed_at", F.lag("result").over(w).alias("p"), F.lag("executed_at").over(w).alias("pt"), CARRIED)
    got = sorted(tuple(r)[:4] for r in got.where(~F.col(CARRIED)).collect())
    plain = Window.partitionBy("check_id").orderBy("executed_at")
    want = sorted(
        tuple(r) for r in df.select("check_id", "executed_at", F.lag("result").over(plain), F.lag("executed_at").over(plain)).collect()
    )
    assert got == want


def test_transitions_and_anomalies_equal_pandas(spark, monkeypatch):
    monkeypatch.setattr(R, "RUNS_PER_SEGMENT", 9)
    history = made_up_history(spark)
    pdf = history.toPandas().drop_duplicates()
    sev = {"OK": 0, "KO": 1, "ERROR": 3}
    pdf["sev"] = pdf["result"].map(lambda r: sev.get(r, 2))
    runs = pdf.sort_values("sev").groupby(["check_id", "executed_at"]).tail(1)
    runs = runs.sort_values(["check_id", "executed_at"])
    runs["prev"] = runs.groupby("check_id")["result"].shift()
    runs["prev_t"] = runs.groupby("check_id")["executed_at"].shift()
    flips = runs[runs["prev_t"].notna() & ~((runs["result"] == runs["prev"]) | (runs["result"].isna() & runs["prev"].isna()))]
    got = sorted((r.check_id, r.executed_at) for r in R.transitions(history).collect())
    assert got == sorted((c, t.to_pydatetime()) for c, t in zip(flips["check_id"], flips["executed_at"]))

    rows = pdf.copy()
    rows["total"] = rows["details"].str.extract(r"(\d+), ")[0].astype(int)
    rows = rows[["check_id", "executed_at", "total"]].drop_duplicates().sort_values(["check_id", "executed_at", "total"])
    expect = []
    for cid, g in rows.groupby("check_id"):
        vals = g["total"].tolist()
        times = g["executed_at"].tolist()
        for i in range(len(vals)):
            base = pd.Series(vals[max(0, i - 20):i], dtype=float)
            if len(base) >= 5 and base.std(ddof=0) > 0 and abs((vals[i] - base.mean()) / base.std(ddof=0)) > 3:
                expect.append((cid, times[i].to_pydatetime()))
    got = sorted((r.check_id, r.executed_at) for r in R.row_count_anomalies(history).collect())
    assert got == sorted(expect)


def test_streaks_count_runs_after_last_pass(spark):
    rows = [
        ("A", "OK", datetime(2024, 1, 1)),
        ("A", "KO", datetime(2024, 1, 2)),
        ("A", None, datetime(2024, 1, 3)),
        ("A", "ERROR", datetime(2024, 1, 4)),
        ("A", "OK", datetime(2024, 1, 4)),
        ("B", "KO", datetime(2024, 1, 1)),
        ("B", "OK", datetime(2024, 1, 2)),
        ("C", "KO", datetime(2024, 1, 1)),
        ("C", "KO", datetime(2024, 1, 1)),
    ]
    history = spark.createDataFrame([(c, "n", "FRESHNESS", r, "{}", t) for c, r, t in rows], RESULT_SCHEMA)
    got = {r.check_id: (r.streak, r.streak_since, r.streak_results) for r in R.failure_streaks(history).collect()}
    assert got == {
        "A": (3, datetime(2024, 1, 2), [None, "ERROR", "KO"]),
        "B": (0, None, []),
        "C": (1, datetime(2024, 1, 1), ["KO"]),
    }


def test_schedule_parsing(spark):
    df = spark.createDataFrame([(s,) for s in ["15 MINUTE", " 2 hour ", "1 DAY", "0 MINUTE", "USING CRON 0 6 * * * UTC", None, "5 MINUTES"]], "s string")
    got = [r[0] for r in df.select(R.schedule_minutes(F.col("s"))).collect()]
    assert got == [15, 120, 1440, None, None, None, None]


def test_segments_are_even_with_one_very_old_run(spark):
    old = spark.range(1).selectExpr("'A' AS check_id", "timestamp'2014-01-01 00:00:00' AS executed_at")
    recent = spark.range(5000).selectExpr("'A' AS check_id", "timestampadd(SECOND, id, timestamp'2024-01-01 00:00:00') AS executed_at")
    seg = segmented(old.union(recent), ["check_id"], "executed_at", 1, rows_per_segment=500)
    assert seg.where(~F.col(CARRIED)).groupBy(SEGMENT).count().agg(F.max("count")).first()[0] <= 1000


def test_only_whole_json_objects_are_valid(spark):
    from vigil.functions.evidence import is_json_object

    good = ['{}', ' {"a": [1, {"b": null}]} ', '{"a": 1, "a": 2}']
    bad = ['', 'null', '[1]', '{"a": 5', '{"a": 5} junk', '{} {}', '{},"c":{}', "{'a': 1}", '{a: 1}', '{"a": NaN}', '{"a": 1,}', '{"a": "\t"}', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(is_json_object(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)


OLD_NAMES = {
    "NUM_DUPLICADOS": "duplicate_keys", "CLAVES": "key_columns", "MAX_DATE": "max_date", "SLA_MINUTES": "sla_minutes",
    "TOTAL_ROWS": "total_rows",
}


def in_todays_form(details):
    """The evidence as a comparable value, renamed by plain Python."""
    try:
        found = json.loads(details)
    except (TypeError, ValueError):
        return details
    if not isinstance(found, dict):
        return details
    metric = {"SOURCE_VALUE", "TARGET_VALUE", "REL_DIFF"}
    renamed = {
        (n if isinstance(v, dict) else OLD_NAMES.get(n, n)): (
            {k.lower() if k in metric else k: x for k, x in v.items()} if isinstance(v, dict) else v
        )
        for n, v in found.items()
    }
    return json.dumps(renamed, sort_keys=True)


def test_evidence_in_current_names(spark):
    """All texts are made up for the test."""
    texts = [
        None, "", "no JSON", "[1]", '"MAX_DATE"', "{}", '{"MAX_DATE": null, "x": "MAX_DATE"}', '{"TOTAL_ROWS": 1} x',
        '{"MAX_DATE": {"SOURCE_VALUE": 1.50, "MAX_DATE": 2, "deep": {"REL_DIFF": 1}}, "REL_DIFF": 0.1, "CLAVES": "a, \\"b\\""}',
        '{"n \\"q\\"": {"TARGET_VALUE": "1", "t": true}, "NUM_DUPLICADOS": 12345678901234567890, "TOTAL_ROWS": [{"TOTAL_ROWS": 1}]}',
        r'{"\u0054OTAL_ROWS": 5, "e": {}}', '{"total_rows": 1,  "a":"kept as it is"}',
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", "t", current_names(F.col("t")).alias("now"))
    for r in rows.collect():
        assert in_todays_form(r.now) == in_todays_form(r.t), r
        assert not r.now or '"CLAVES":' not in r.now
    assert {r.i: r.now for r in rows.collect()}[11] == texts[11]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_migrated_history_equals_plain_python(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    names = {}
    for r in spark.read.parquet(f"{tables}/check_definitions.parquet").select("check_id", "check_name").collect():
        names.setdefault(r.check_id, set()).update({r.check_name} - {None})
    stored = {tuple(r) for t in ("check_runs", "suite_results") for r in spark.read.parquet(f"{tables}/{t}.parquet").select(*RESULT_COLUMNS).collect()}
    want = Counter()
    for check, name, kind, result, details, at in stored:
        if name == f"TASK_{check}" and len(names.get(check, ())) == 1:
            name = min(names[check])
        want[check, name, kind, result, in_todays_form(details), at, at.date()] += 1
    table = new_table("migrated")
    for _ in range(2):
        found = migrated_history(spark, tables, table).collect()
        assert Counter((*r[:4], in_todays_form(r.details), *r[5:]) for r in found) == want
    assert not any('"MAX_DATE":' in (r.details or "").replace(" ", "") for r in found)
