"""Session helpers: shared folders come from the session, run folders are new."""

from __future__ import annotations

from vigil.session import reliable_checkpoint, shared_root, utc, work_dir


def test_run_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/vigil/job/")
    assert work_dir(spark, "job", "/shared/base/").startswith("/shared/base/vigil/job/")


def test_checkpoint_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    cut = reliable_checkpoint(df)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert sorted(r.x for r in cut.collect()) == list(range(0, 20, 2))


def test_utc_instants():
    assert utc(2024, 2, 1).isoformat() == "2024-02-01T00:00:00+00:00"
