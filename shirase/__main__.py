"""Run one job from the command line and write its result as Parquet.

    python -m shirase issues.parse_issue_files --base /data/archive --out /data/out/notices
    spark-submit shirase/__main__.py publish.audit_publication --base ... --out ...

The job is named ``<module>.<function>`` within ``shirase.plans`` (or
``shirase.streaming``); it receives the Spark session and the base folder of
the input tables.  The session comes from ``getOrCreate`` so that the
cluster's own settings (``spark-submit --conf``) apply.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("shirase.plans", "shirase.streaming")


def resolve(name: str):
    module, _, function = name.rpartition(".")
    for package in PACKAGES:
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, function):
            return getattr(mod, function)
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shirase", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. issues.parse_issue_files")
    parser.add_argument("--base", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder for the result (Parquet)")
    parser.add_argument("--partition-by", default="", help="comma-separated partition columns")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shirase {args.job}").getOrCreate()
    df = resolve(args.job)(spark, args.base)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by.split(","))
    writer.parquet(args.out)


if __name__ == "__main__":
    main()
