"""Run one job from the command line and show or save its result.

    python -m tessera viewing.churn_panel /data/viewing --show 20
    python -m tessera retail.top_states_per_region /data/retail --out /data/reports/top_states

The job is ``<module>.<function>`` under ``tessera.plans``; every job takes ``(spark, data_dir)``.
Set ``--master`` for a cluster; stored tables, models and stream state go under the session's
``spark.checkpoint.dir`` (pass ``--conf spark.checkpoint.dir=...`` when the cluster does not set it).
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. viewing.churn_panel")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it (the path must not exist)")
    args = parser.parse_args(argv)

    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tessera.plans.{module}"), name)
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"tessera {args.job}", args.shuffle_partitions, extra)
    try:
        result = job(spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        elif args.show:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
