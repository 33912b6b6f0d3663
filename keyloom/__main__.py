"""Command line: run one job over a tables folder and write its output.

    python -m keyloom JOB --tables DIR --out DIR [--overwrite] [--master URL]
    python -m keyloom --list
"""

from __future__ import annotations

import argparse
import inspect

from keyloom.plans import bloom_jobs, cube_jobs, file_jobs, graph_jobs, join_jobs, measurement_jobs, ml_jobs, report_jobs, text_jobs
from keyloom.session import build_session

MODULES = [text_jobs, measurement_jobs, join_jobs, graph_jobs, ml_jobs, bloom_jobs, cube_jobs, file_jobs, report_jobs]


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="keyloom")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--out")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    fn = table[args.job]
    spark = build_session(args.master)
    params = inspect.signature(fn).parameters
    if "out" in params and args.out:
        fn(spark, args.tables, out=args.out, overwrite=args.overwrite)
    else:
        result = fn(spark, args.tables)
        if args.out:
            result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
        else:
            result.show(20, truncate=False)


if __name__ == "__main__":
    main()
