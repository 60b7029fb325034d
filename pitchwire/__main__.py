"""Run one named job from the command line.

    python -m pitchwire JOB FOLDER [--out PATH] [--show N] [--master URL]

FOLDER holds the captured tables as ``<name>.parquet``. With ``--out`` the
result is written there as Parquet; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse

from pitchwire.plans import archive, forum, messages, microblog, sentiment, trends

MODULES = (messages, trends, sentiment, archive, forum, microblog)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitchwire", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from pitchwire.session import build_session

    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
