"""Run one job over a folder of tables and write its result as Parquet.

    python -m sparkinfer JOB DATA_DIR OUTPUT [--mode overwrite] [--set prior_sd=0.05]
    python -m sparkinfer --list

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (``spark-submit``
options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkinfer.plans import calibration, campaign, elections, feeds, funding, learning, outlook

PLAN_MODULES = (calibration, campaign, elections, feeds, funding, learning, outlook)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``name(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.endswith("_from"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def describe(name: str) -> str:
    """First docstring line of a job, or of its DataFrame form ``<name>_from``."""
    for module in PLAN_MODULES:
        for candidate in (name, f"{name}_from"):
            fn = getattr(module, candidate, None)
            doc = inspect.getdoc(fn) if fn is not None else None
            if doc:
                return doc.splitlines()[0]
    return ""


def setting(text: str) -> tuple[str, object]:
    """``name=value`` with a JSON value, such as ``days=14`` or ``grades=["A", "B"]``."""
    name, _, value = text.partition("=")
    return name, json.loads(value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkinfer", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="Parquet folder to write the result to")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default: errorifexists)")
    parser.add_argument(
        "--set", action="append", default=[], type=setting, metavar="NAME=VALUE", dest="settings",
        help="a keyword argument of the job; may be repeated",
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in available:
            print(f"{name}\t{describe(name)}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"sparkinfer-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir, **dict(args.settings)).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
