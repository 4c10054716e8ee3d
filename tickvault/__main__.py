"""Command line: run one named job over a folder of tables.

    python -m tickvault JOB BASE_DIR [--out PATH] [--show N] [--master URL]

With ``--out`` the result is written as Parquet; otherwise ``--show`` rows are
printed.  ``python -m tickvault --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from tickvault import jobs

    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "default_replay_ranges"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickvault")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    from tickvault import jobs
    from tickvault.session import build_session

    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
