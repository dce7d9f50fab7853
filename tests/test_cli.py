"""The job catalogue and the command-line runner."""

from upkeep.__main__ import main
from upkeep.jobs import JOBS, run
from upkeep.sources.tables import read_current


def test_catalogue_names_every_job_once():
    assert len(JOBS) == 98
    assert all(name == f.__name__ for name, f in JOBS.items())


def test_run_and_write_a_job(spark, sf_dir, tmp_path):
    df = run(spark, "top_locations", sf_dir, k=3)
    assert df.count() == 3
    out = str(tmp_path / "top")
    assert main(["top_locations", sf_dir, "--param", "k=3", "--out", out]) == 0
    assert read_current(spark, out).count() == 3
