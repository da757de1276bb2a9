"""Run one kelpie job over a folder of tables and write its result as Parquet, or load a file.

    python -m kelpie.cli JOB TABLES_FOLDER OUTPUT_PATH [--mode overwrite|append|error]
    python -m kelpie.cli load CSV_PATH TARGET_PATH [--load-mode append|upsert|insert|overwrite]

``JOB`` is ``<plan module>.<function>`` under ``kelpie.plans``, for example
``review_quality.quality_report`` or ``loads.job_upsert_load``; ``--list`` prints them.
``load`` adds one ``;``-delimited CSV file of listings to the table stored at a path, which the first
load creates. The Spark session comes from the environment (``spark-submit`` settings); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import kelpie.plans
from kelpie.plans.replays import LOAD_MODES, load_csv


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, folder)`` function of the plan modules, by ``module.function``."""
    found = {}
    for info in pkgutil.iter_modules(kelpie.plans.__path__):
        module = importlib.import_module(f"kelpie.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and write its result."""
    parser = argparse.ArgumentParser(prog="kelpie", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--mode", default="error", choices=["overwrite", "append", "error"])
    parser.add_argument("--load-mode", default="append", choices=LOAD_MODES)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("JOB, TABLES_FOLDER and OUTPUT_PATH are required")
    if args.job == "load":
        session = SparkSession.builder.appName(f"kelpie load {args.folder}").getOrCreate()
        print(load_csv(session, args.folder, args.output, args.load_mode), "rows written")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"kelpie {args.job}").getOrCreate()
    registry[args.job](spark, args.folder).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
