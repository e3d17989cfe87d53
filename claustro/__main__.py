"""Run one job and write its result as Parquet.

    python -m claustro plans.stats:monthly_subject_mean /data/tables /data/out/medias [--master local[*]]

The job is given as module:function under the claustro package; it is called with
(spark, data_dir) and its DataFrame is written to the output path."""

from __future__ import annotations

import argparse
import importlib

from claustro.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m claustro")
    parser.add_argument("job", help="module:function under claustro, e.g. plans.stats:monthly_subject_mean")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("out", help="output Parquet path")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.split(":")
    job = getattr(importlib.import_module(f"claustro.{module_name}"), func_name)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
