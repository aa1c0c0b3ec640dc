"""Command line: run one job over a folder of tables and write its result.

    python -m churnlens build_user_features /data/tables /data/out/user_features
    spark-submit churnlens/cli.py segment_churn_report /data/tables /data/out/segments --format csv

The session comes from ``build_session`` (master and settings from
spark-submit or the environment); the result is written with the chosen
format and save mode.
"""

from __future__ import annotations

import argparse
import sys

from churnlens.plans import delivery_jobs, log_jobs, model_jobs, score_jobs, stream_jobs

MODULES = (log_jobs, score_jobs, model_jobs, delivery_jobs, stream_jobs)


def available_jobs() -> dict:
    """Public jobs of the plan modules: functions taking (spark, base_dir)."""
    import inspect
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="churnlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding listen_log, log_lines, model_runs, model_scores")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)

    from churnlens.session import build_session
    spark = build_session(app_name=f"churnlens-{args.job}")
    df = jobs[args.job](spark, args.tables)
    writer = df.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
