"""Run one job from the command line.

    python -m roadfeed plans.incidents:incident_rows /data/feeds --out /data/out/incident_rows

The job is ``module:function`` under the package (any function taking a
SparkSession and the folder of feed tables).  Without ``--out`` the row count
and the first rows are printed; with it the result is written as parquet.
"""

from __future__ import annotations

import argparse
import importlib

from roadfeed.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m roadfeed", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function, e.g. plans.incidents:incident_rows")
    parser.add_argument("tables", help="folder holding the feed tables")
    parser.add_argument("--out", help="write the result as parquet to this path")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"roadfeed.{module_name}"), func_name)
    spark = local_session(args.cores)
    df = job(spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{df.count()} rows")
        df.show(10, truncate=60)


if __name__ == "__main__":
    main()
