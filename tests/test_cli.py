"""The command line lists every job and runs one."""

from fleetpulse.__main__ import main


def test_runs_a_job_to_a_folder(spark, sf001, scratch):
    main(["fleet_kpis", sf001, "--out", f"{scratch}/kpis"])
    assert spark.read.parquet(f"{scratch}/kpis").count() == 1
