"""Run one job from the command line.

    python -m qalake <module>.<job> <data_dir> [--out PATH] [--show N]
    python -m qalake load-month <data_dir> --lake PATH --table TABLE --month YYYY-MM

``<module>`` is one of reports, tables, validation, ingest, warehouse, exports, graph,
community, upkeep (under ``qalake.plans``) or streaming (``qalake.streaming.jobs``). The
result is written as Parquet to ``--out`` (replacing it), or its first rows are printed.

``load-month`` curates one month of one table into the lake at ``--lake``. It replaces that
month and leaves the others, so it can run every month, and again after a failure.
"""

from __future__ import annotations

import argparse
import importlib
import re

from pyspark.sql import SparkSession

from qalake import schemas
from qalake.plans import ingest

LOAD_MONTH = "load-month"
MODULES = {
    "reports": "qalake.plans.reports",
    "tables": "qalake.plans.tables",
    "validation": "qalake.plans.validation",
    "ingest": "qalake.plans.ingest",
    "warehouse": "qalake.plans.warehouse",
    "exports": "qalake.plans.exports",
    "graph": "qalake.plans.graph",
    "community": "qalake.plans.community",
    "upkeep": "qalake.plans.upkeep",
    "streaming": "qalake.streaming.jobs",
}


def resolve(name: str):
    """``module.job`` -> the job function."""
    module, _, job = name.partition(".")
    if module not in MODULES or not job:
        raise SystemExit(f"unknown job {name!r}; expected {LOAD_MONTH} or <module>.<job> with module in {sorted(MODULES)}")
    fn = getattr(importlib.import_module(MODULES[module]), job, None)
    if not callable(fn):
        raise SystemExit(f"{MODULES[module]} has no job {job!r}")
    return fn


def _month(text: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a month like 2015-06")
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m qalake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--lake")
    parser.add_argument("--table", choices=schemas.TABLES)
    parser.add_argument("--month", type=_month)
    args = parser.parse_args(argv)
    target = (args.lake, args.table, args.month)
    if args.job == LOAD_MONTH and not all(target):
        parser.error(f"{LOAD_MONTH} needs --lake, --table and --month")
    if args.job != LOAD_MONTH and any(target):
        parser.error(f"--lake, --table and --month belong to {LOAD_MONTH}")
    job = None if args.job == LOAD_MONTH else resolve(args.job)
    spark = SparkSession.builder.appName(f"qalake {args.job}").getOrCreate()
    result = job(spark, args.data_dir) if job else ingest.load_into_lake(spark, args.data_dir, *target)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
