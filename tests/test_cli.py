"""The command line lists the jobs and runs one into a new folder."""

from __future__ import annotations

from vigil.__main__ import jobs, main


def test_jobs_are_listed(capsys):
    found = jobs()
    assert "checks.run_check_suite" in found and "landing.landed_order_uniqueness" in found
    assert not any(name.split(".")[1].startswith("read_") for name in found)
    assert main(["list"]) == 0
    assert "checks.run_check_suite" in capsys.readouterr().out


def test_run_writes_the_result(spark, data_dir, scratch):
    out = f"{scratch}/result"
    assert main(["run", "landing.landed_order_uniqueness", f"{data_dir}/sf0.001", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.key_columns == "order_id" and row.total_rows > 0
