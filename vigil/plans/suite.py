"""The suite runner: evaluate every active declared check and append one
verdict with its evidence per definition row to the results history.

Definitions are metadata and are read on the driver; monitored rows never
are. Checks are grouped so that Spark does the least work:

* all freshness checks of one table run as one conditional aggregate (one
  scan), and its uniqueness checks as one aggregate for each key list and
  filter;
* every distinct consistency query runs once, however many definitions use
  it, and all metric comparisons run as one job.

A rejected definition, a missing table and any evaluation failure give an
ERROR row; a failing fused job is retried check by check so that one bad
check cannot abort the others.
"""

from __future__ import annotations

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import ERROR, KO, OK, as_timestamp, key_struct, passes, rel_diff
from vigil.functions.evidence import evidence_json
from vigil.operators.consistency import effective_threshold, metric_rows, wrap_query
from vigil.operators.definitions import is_active, load_definitions, validate_definitions
from vigil.operators.freshness import FreshnessCase, freshness_cases
from vigil.operators.uniqueness import UniquenessCase, uniqueness_cases
from vigil.session import now_utc
from vigil.sources.history import append_results
from vigil.sources.schemas import CONSISTENCY, FRESHNESS, RESULT_COLUMNS, RESULT_SCHEMA, UNIQUENESS

Resolver = Callable[[str, str], DataFrame]


def catalog_resolver(spark: SparkSession) -> Resolver:
    """Resolve ``schema.table`` through the session catalog."""

    def resolve(schema: str, table: str) -> DataFrame:
        return spark.table(f"`{schema}`.`{table}`")

    return resolve


def mapping_resolver(tables: Mapping[str, DataFrame], fallback: Resolver | None = None) -> Resolver:
    """Resolve ``schema.table`` from a mapping of qualified names to
    DataFrames, then through ``fallback`` (if any)."""

    def resolve(schema: str, table: str) -> DataFrame:
        name = f"{schema}.{table}"
        if name in tables:
            return tables[name]
        if fallback is None:
            raise LookupError(f"table or view not found: {name}")
        return fallback(schema, table)

    return resolve


@dataclass
class _Def:
    idx: int
    row: Row


def _message(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


def _error(d: _Def, message: str) -> tuple:
    return (d.idx, ERROR, json.dumps({"error": message}, ensure_ascii=False))


def _freshness_evidence() -> F.Column:
    return evidence_json(F.struct("max_date", "sla_minutes", "total_rows"))


def _uniqueness_evidence() -> F.Column:
    return evidence_json(F.struct("duplicate_keys", "key_columns", "total_rows"))


def _run_freshness(df: DataFrame, defs: list[_Def], as_of: datetime) -> list[tuple]:
    """All freshness definitions of one table; definitions sharing a column,
    filter and SLA share one case of the fused aggregate."""
    out, cases, owners = [], {}, defaultdict(list)
    for d in defs:
        spec = (d.row.columns_key, d.row.where_clause, int(d.row.reference_value))
        if spec not in cases:
            column, where, sla = spec
            case = FreshnessCase(str(len(cases)), column, sla, where)
            try:
                df.select(as_timestamp(case.column), passes(case.where)).schema
            except Exception as exc:
                out.append(_error(d, _message(exc)))
                continue
            cases[spec] = case
        owners[cases[spec].case_id].append(d)

    def collect(cs: list[FreshnessCase]) -> list[tuple]:
        res = freshness_cases(df, cs, as_of).select("case_id", "result", _freshness_evidence().alias("details"))
        return [(d.idx, r.result, r.details) for r in res.collect() for d in owners[r.case_id]]

    out.extend(_with_fallback(list(cases.values()), collect, owners))
    return out


def _run_uniqueness(spark: SparkSession, df: DataFrame, defs: list[_Def]) -> list[tuple]:
    """All uniqueness definitions of one table; definitions sharing a key
    list and filter share one aggregation."""
    out, cases, owners = [], {}, defaultdict(list)
    for d in defs:
        spec = (d.row.columns_key, d.row.where_clause)
        if spec not in cases:
            case = UniquenessCase(str(len(cases)), *spec)
            try:
                df.select(key_struct(case.keys), passes(case.where)).schema
            except Exception as exc:
                out.append(_error(d, _message(exc)))
                continue
            cases[spec] = case
        owners[cases[spec].case_id].append(d)

    def collect(cs: list[UniquenessCase]) -> list[tuple]:
        res = uniqueness_cases(spark, df, cs).select("case_id", "result", _uniqueness_evidence().alias("details"))
        return [(d.idx, r.result, r.details) for r in res.collect() for d in owners[r.case_id]]

    out.extend(_with_fallback(list(cases.values()), collect, owners))
    return out


def _with_fallback(cases: list, collect, owners: dict) -> list[tuple]:
    """Evaluate all cases together; if that fails, one by one, so a failing
    case gives ERROR rows only for its own definitions."""
    if not cases:
        return []
    try:
        return collect(cases)
    except Exception:
        out = []
        for c in cases:
            try:
                out.extend(collect([c]))
            except Exception as exc:
                out.extend(_error(d, _message(exc)) for d in owners[c.case_id])
        return out


def _parallel(tasks: list, parallelism: int) -> list:
    """Run independent Spark actions from a small thread pool so the
    scheduler can overlap their stages; results keep the task order."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _run_consistency(spark: SparkSession, defs: list[_Def], scale: int, parallelism: int = 1) -> list[tuple]:
    """Each distinct query text runs once (its one-row result is a handful of
    metrics); the comparisons of all definitions then run as one job."""
    texts: dict[str, int] = {}
    for d in defs:
        for q in (d.row.consistency_source_query, d.row.consistency_target_query):
            texts.setdefault(q, len(texts))
    metrics: list[tuple] = []
    failed: dict[int, str] = {}

    def one_query(text: str, qid: int) -> tuple[int, list | None, str | None]:
        try:
            rows = metric_rows(spark.sql(wrap_query(text)), scale).collect()
            return qid, [(qid, r.metric, r.value) for r in rows], None
        except Exception as exc:
            return qid, None, _message(exc)

    for qid, rows, error in _parallel([lambda t=t, q=q: one_query(t, q) for t, q in texts.items()], parallelism):
        if error is None:
            metrics.extend(rows)
        else:
            failed[qid] = error

    out, runnable = [], []
    for d in defs:
        s, t = texts[d.row.consistency_source_query], texts[d.row.consistency_target_query]
        if s in failed or t in failed:
            out.append(_error(d, failed.get(s) or failed.get(t)))
        else:
            runnable.append((d.idx, s, t, effective_threshold(d.row.threshold_diff)))
    if not runnable:
        return out
    owners = {d.idx: [d] for d in defs}
    cases = [_Comparison(*case) for case in runnable]
    return out + _with_fallback(cases, lambda cs: _compare(spark, metrics, cs, scale), owners)


class _Comparison(NamedTuple):
    case_id: int
    source: int
    target: int
    threshold: float


def _compare(spark: SparkSession, metrics: list[tuple], runnable: list[_Comparison], scale: int) -> list[tuple]:
    """Verdicts of definitions whose queries gave ``(query, metric, value)``."""
    if not metrics:
        return [(idx, OK, "{}") for idx, *_ in runnable]
    dec = T.DecimalType(38, scale)
    m_schema = T.StructType([T.StructField("qid", T.IntegerType()), T.StructField("metric", T.StringType()), T.StructField("value", dec)])
    m = spark.createDataFrame([(q, n, Decimal(v)) for q, n, v in metrics], m_schema)
    plan = spark.createDataFrame(runnable, "idx int, sq int, tq int, threshold double")
    src = m.select(F.col("qid").alias("sq"), "metric", F.col("value").alias("source_value"))
    tgt = m.select(F.col("qid").alias("tq"), "metric", F.col("value").alias("target_value"))
    pairs = plan.join(src, "sq").join(tgt, ["tq", "metric"])
    pairs = pairs.withColumn("rel_diff", rel_diff(F.col("source_value"), F.col("target_value")))
    entry = F.struct("metric", F.struct("source_value", "target_value", "rel_diff").alias("v"))
    verdicts = pairs.groupBy("idx").agg(
        F.coalesce(F.bool_or(F.col("rel_diff") > F.col("threshold")), F.lit(False)).alias("failed"),
        F.map_from_entries(F.collect_list(entry)).alias("metrics"),
    )
    found = {
        r.idx: (r.idx, KO if r.failed else OK, r.details)
        for r in verdicts.select("idx", "failed", F.to_json("metrics").alias("details")).collect()
    }
    return [found.get(idx, (idx, OK, "{}")) for idx, *_ in runnable]


def evaluate_definitions(
    spark: SparkSession,
    definitions: DataFrame,
    as_of: datetime | None = None,
    resolve: Resolver | None = None,
    scale: int = 6,
    parallelism: int = 4,
    check_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Verdicts of all active definition rows: the six result columns.

    ``definitions`` may lack columns (they are conformed first). Tables are
    resolved with ``resolve(schema, table)`` (default: the session catalog);
    consistency queries run with ``spark.sql`` against the session catalog.
    All rows share one ``executed_at``: ``as_of``, the clock of the run.
    Up to ``parallelism`` independent Spark jobs are in flight at once.
    With ``check_ids``, only those definitions run, and an id that names no
    definition gives an ERROR row of its own.
    """
    clock = as_of or now_utc()
    resolve = resolve or catalog_resolver(spark)
    validated = validate_definitions(load_definitions(definitions, clock))
    wanted = None if check_ids is None else sorted(set(check_ids))
    if wanted is not None:
        validated = validated.where(F.col("check_id").isin(wanted))
    rows = [_Def(i, r) for i, r in enumerate(validated.where(is_active()).collect())]
    unknown = [] if wanted is None else sorted(set(wanted) - {r[0] for r in validated.select("check_id").collect()})

    verdicts: list[tuple] = []
    by_table: dict[tuple, dict[str, list[_Def]]] = defaultdict(lambda: defaultdict(list))
    consistency: list[_Def] = []
    for d in rows:
        r = d.row
        if r.reason is not None:
            verdicts.append(_error(d, f"invalid definition: {r.reason}"))
        elif r.check_type == CONSISTENCY:
            consistency.append(d)
        else:
            by_table[(r.target_schema, r.target_table)][r.check_type].append(d)

    tasks = []
    for (schema, table), kinds in by_table.items():
        try:
            df = resolve(schema, table)
            df.schema
        except Exception:
            message = f"table or view not found: {schema}.{table}"
            verdicts.extend(_error(d, message) for ds in kinds.values() for d in ds)
            continue
        if kinds.get(FRESHNESS):
            tasks.append(lambda df=df, ds=kinds[FRESHNESS]: _run_freshness(df, ds, clock))
        if kinds.get(UNIQUENESS):
            tasks.append(lambda df=df, ds=kinds[UNIQUENESS]: _run_uniqueness(spark, df, ds))
    tasks.append(lambda: _run_consistency(spark, consistency, scale, parallelism))
    for part in _parallel(tasks, parallelism):
        verdicts.extend(part)

    by_idx = {v[0]: v for v in verdicts}
    out = [
        (d.row.check_id, d.row.check_name, d.row.check_type, by_idx[d.idx][1], by_idx[d.idx][2], clock)
        for d in rows
    ]
    out += [(cid, None, None, ERROR, json.dumps({"error": f"unknown check id: {cid}"}), clock) for cid in unknown]
    return spark.createDataFrame(out, RESULT_SCHEMA)


def run_suite(
    spark: SparkSession,
    definitions: DataFrame,
    history_path: str | None = None,
    as_of: datetime | None = None,
    resolve: Resolver | None = None,
    scale: int = 6,
    check_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Evaluate the definitions and append the verdicts to the history at
    ``history_path`` (date-partitioned, append-only). Returns this run's rows."""
    results = evaluate_definitions(spark, definitions, as_of, resolve, scale, check_ids=check_ids)
    if history_path is not None:
        append_results(results, history_path)
    return results.select(*RESULT_COLUMNS)


def summarize(results: DataFrame) -> DataFrame:
    """Rows of a suite run counted per (check_type, result)."""
    return results.groupBy("check_type", "result").agg(F.count(F.lit(1)).alias("n"))


__all__ = ["evaluate_definitions", "run_suite", "summarize", "catalog_resolver", "mapping_resolver"]
