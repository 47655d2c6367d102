"""Run one job over a folder of tables and write its result.

    python -m ledgerflow list
    python -m ledgerflow budget_overview /data/finance /data/out/overview --format parquet
    python -m ledgerflow filter_period /data/finance /data/out/march --param year=2024 --param month=3

Parameters are passed as ``name=value``; dates are written yyyy-mm-dd and
lists comma-separated. The session comes from ``spark-submit`` settings, with
the engine's recommended settings filled in where unset.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

PLAN_MODULES = ("budgets", "search", "reports", "quality", "statements", "categories", "manual", "exports", "streams", "downloads")


def available_jobs() -> dict:
    """Every job of the form job(spark, data_dir, ...) in ledgerflow.plans, by name."""
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"ledgerflow.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or attr.startswith(("_", "write_", "run_")):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[attr] = fn
    return jobs


def _convert(value: str, default):
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(value)
    if isinstance(default, (list, tuple)):
        return [v for v in value.split(",") if v]
    if default is None and len(value) == 10 and value[4] == "-":
        return dt.date.fromisoformat(value)
    if default is None and value.isdigit():
        return int(value)
    return value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--param", action="append", default=[], help="name=value job parameter")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()[0] if jobs[name].__doc__ else ""
            print(f"{name}: {doc}")
        return 0
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a job from 'list', a tables folder and an output path")

    job = jobs[args.job]
    signature = inspect.signature(job)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        if key not in signature.parameters:
            parser.error(f"{args.job} has no parameter {key}")
        params[key] = _convert(value, signature.parameters[key].default)

    from ledgerflow.session import build_session

    spark = build_session(app_name=f"ledgerflow-{args.job}")
    result = job(spark, args.data_dir, **params)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
