"""Run one job from the command line.

    python -m cinefold list
    python -m cinefold top_n /data/movies --out /data/out/top_n
    python -m cinefold sparsity /data/movies --show 20

Each job reads the Parquet tables of the folder and either writes its result
as Parquet (``--out``, overwriting) or prints some rows (``--show``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cinefold.plans import feed, profiling, serving, training, upkeep


def jobs() -> dict:
    found = {}
    for module in (profiling, serving, feed, training, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", "'DataFrame'")
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and returns_frame
                    and not name.startswith("_")):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cinefold")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = SparkSession.builder.appName(f"cinefold-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
