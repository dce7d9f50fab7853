"""Run one job from the command line.

    python -m upkeep JOB DATA_DIR [--param name=value ...] [--out TABLE] [--show N]

With ``--out`` the result becomes the current version of the table at TABLE (nothing is
deleted); otherwise the first rows are printed. Parameter values are read as Python
literals when they parse as one (2024, None, ['ENERO']) and as text otherwise.
"""

from __future__ import annotations

import argparse
import ast
import sys

from upkeep.jobs import JOBS, run
from upkeep.session import build_session
from upkeep.sources.tables import replace_table


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m upkeep", description="Run a maintenance analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="table folder to write the result to, as a new version")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"upkeep-{args.job}")
    df = run(spark, args.job, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        print(f"{replace_table(df, args.out)} rows written to {args.out}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
