"""Command line: ``python -m formcast {build,evaluate,predict} --input DIR --output DIR``.

* ``build``    -- stored responses to the history table and CSV, plus the quarantine
* ``evaluate`` -- baseline, holdout and walk-forward errors, folds and importances
* ``predict``  -- ranked predictions for the next gameweek as CSV; prints the top 15

Run under ``spark-submit`` on a cluster (``spark.checkpoint.dir`` should name a
shared folder), or with ``--master local[*]`` for a local run.
"""

from __future__ import annotations

import argparse

from formcast.operators.model import GBTSettings
from formcast.plans.evaluate import run_evaluate
from formcast.plans.history import run_build_history
from formcast.plans.predict import run_predict
from formcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="formcast")
    parser.add_argument("command", choices=["build", "evaluate", "predict"])
    parser.add_argument("--input", required=True, help="folder of stored responses")
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    parser.add_argument("--trees", type=int, default=GBTSettings.trees)
    parser.add_argument("--history", default=None, help="saved history (Parquet table or CSV folder) to read instead of rebuilding it")
    args = parser.parse_args(argv)
    spark = build_session(f"formcast-{args.command}", args.master)
    settings = GBTSettings(trees=args.trees)
    if args.command == "build":
        print(f"history rows: {run_build_history(spark, args.input, args.output)}")
    elif args.command == "evaluate":
        run_evaluate(spark, args.input, args.output, settings, history_path=args.history).show(truncate=False)
        spark.read.parquet(f"{args.output.rstrip('/')}/feature_importances").orderBy("rank").show(27, truncate=False)
    else:
        run_predict(spark, args.input, args.output, settings, history_path=args.history)


if __name__ == "__main__":
    main()
