"""Properties of the check rules over generated inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigil.operators.consistency import check_consistency
from vigil.operators.freshness import check_freshness
from vigil.session import utc

CLOCK = utc(2024, 2, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

minutes_back = st.lists(st.one_of(st.none(), st.integers(-120, 5000)), max_size=6)


@SETTINGS
@given(offsets=minutes_back, sla=st.integers(0, 3000), extra=st.integers(1, 3000))
def test_raising_the_sla_never_fails_a_passing_check(spark, offsets, sla, extra):
    base = datetime(2024, 2, 1)
    df = spark.createDataFrame([(None if o is None else base - timedelta(minutes=o),) for o in offsets], "ts timestamp")
    strict = check_freshness(df, "ts", sla, None, CLOCK).first().result
    loose = check_freshness(df, "ts", sla + extra, None, CLOCK).first().result
    assert not (strict == "OK" and loose == "KO")


metric = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 3)))


@SETTINGS
@given(a=metric, b=metric, t=st.floats(0.0001, 2), extra=st.floats(0, 2))
def test_consistency_properties(spark, a, b, t, extra):
    src = spark.createDataFrame([(a, b)], "x double, y double")
    tgt = spark.createDataFrame([(b, a)], "x double, y double")
    assert check_consistency(src, src, t).first().result == "OK"
    strict = check_consistency(src, tgt, t).first().result
    loose = check_consistency(src, tgt, t + extra).first().result
    assert not (strict == "OK" and loose == "KO")
