"""Run one job from the command line.

    python -m lendlake daily_batch_run --data /data/extracts --day 2026-06-30
    python -m lendlake daily_risk_report --data /data/extracts --as-of 2026-06-30 --out /reports/risk
    python -m lendlake --list

Day and time arguments are ISO text. Without ``--out`` the result is printed
(up to ``--show`` rows); with it, the result is written there as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from lendlake.plans import (
    drawdowns,
    ingest,
    ledger,
    model,
    monitors,
    profiles,
    publishing,
    quality,
    reconciliation,
    repayments,
    reports,
)
from lendlake.session import build_session

MODULES = [reports, ledger, profiles, drawdowns, reconciliation, quality, ingest, monitors, repayments, publishing, model]


def jobs() -> dict:
    """Every public query function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def _value(text: str):
    for parse in (dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding one Parquet file per extract")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=50)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None)
    args, extra = parser.parse_known_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    fn = available[args.job]
    kwargs = {}
    it = iter(extra)
    for flag in it:
        kwargs[flag.lstrip("-").replace("-", "_")] = _value(next(it))
    spark = build_session(f"lendlake-{args.job}", master=args.master)
    result = fn(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
