"""The command line runs a job and writes its result."""

import glob
import os

from churnlens import cli


def test_every_registered_style_job_is_available():
    jobs = cli.available_jobs()
    for name in ["build_user_features", "evaluate_model_runs", "train_churn_model", "stream_ingest_log_lines",
                 "merge_late_events", "segment_churn_report"]:
        assert name in jobs


def test_cli_writes_csv(spark, tables_root, scratch):
    out = os.path.join(scratch, "balance")
    assert cli.main(["class_balance", f"{tables_root}/sf0.001", out, "--format", "csv"]) == 0
    lines = open(glob.glob(os.path.join(out, "*.csv"))[0]).read().splitlines()
    assert lines[0] == "churned,users" and len(lines) >= 2
