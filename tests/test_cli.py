"""The command line lists the jobs and publishes a job's result as a new table."""

import os

from cliniflow.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"subject_status", "sample_dashboard", "slide_inventory", "rename_audit"} <= set(jobs)


def test_run_publishes_a_table(spark, sf0001, scratch):
    out = os.path.join(scratch, "published")
    main(["run", "rescreened_patients", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).columns == ["study_id", "screening_number", "patient_rec_ids",
                                               "records"]
