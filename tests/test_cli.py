"""The command-line runner finds every job by name."""

from salesmart.__main__ import find_job, job_names, main


def test_jobs_are_listed_and_found():
    names = job_names()
    assert "vw_monthly_revenue" in names and "customer_rfm" in names and "full_refresh_run" in names
    assert all(find_job(n) is not None for n in names)
    assert find_job("not_a_job") is None
    assert find_job("Inputs") is None


def test_cli_writes_a_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_category", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
