"""Run one job from the command line.

    python -m stocktake JOB SOURCE_FOLDER [--target FOLDER] [--out FOLDER] [--show N]

Prints the first rows, or writes the result as Parquet with ``--out``. Jobs that
load tables or keep progress put them in ``--target``; run again with the same
folder, a stopped job goes on where it was.
"""

from __future__ import annotations

import argparse
import inspect

from stocktake import jobs
from stocktake.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
                  and inspect.signature(fn).return_annotation == "DataFrame")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stocktake")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder holding the four source feeds")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--target", help="folder of the job's own tables and progress")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {}
    if args.target:
        if "target" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no tables; --target does not apply")
        options["target"] = args.target
    spark = build_session(args.master)
    result = job(spark, args.source, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
