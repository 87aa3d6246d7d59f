"""Run one job from the command line.

    python -m touchcredit JOB SOURCE_FOLDER [--set NAME=VALUE ...] [--out FOLDER] [--show N]
    python -m touchcredit list

``--set`` gives one of the job's own parameters, such as ``model=u_shaped``,
``lookback_days=14`` or ``as_of=2024-04-01``. ``--out`` stores the result as a new version of a Parquet table under that
folder; without it the first ``--show`` rows (default 20) are printed.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from pyspark.sql import SparkSession

from touchcredit.plans import core, incremental, models, operators, planning, publish, reports, upkeep
from touchcredit.sources.sinks import write_version
from touchcredit.streaming import jobs as streams

_MODULES = (core, reports, models, planning, operators, publish, upkeep, incremental, streams)


def jobs() -> dict[str, object]:
    """Every public job ``(spark, source_folder) -> DataFrame`` by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "source_dir"] and not required:
                found.setdefault(name, fn)
    return found


def parameter(text: str) -> tuple[str, object]:
    """``NAME=VALUE`` as a name and a value: a number or tuple if it reads as one, text otherwise."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or store its result."""
    parser = argparse.ArgumentParser(prog="touchcredit", description="Run one attribution job.")
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("source", nargs="?", help="folder holding the source Parquet datasets")
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="store the result as a Parquet table version under this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source folder; use 'list' to see jobs")
    chosen = dict(args.set)
    if unknown := chosen.keys() - list(inspect.signature(available[args.job]).parameters)[2:]:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"touchcredit-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source, **chosen)
    if args.out:
        print(write_version(result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
