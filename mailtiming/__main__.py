"""Run one job from the command line and write its result as Parquet.

    spark-submit mailtiming/__main__.py send_time_refresh /data/extracts/2026-12-01 \
        --out /data/results/profiles --as-of "2026-12-01 00:00:00" --country-id 31
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from mailtiming.jobs import all_jobs, run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mailtiming", description=__doc__)
    parser.add_argument("job", choices=sorted(all_jobs()))
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per extract")
    parser.add_argument("--out", help="write the result here as Parquet; print a sample otherwise")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--country-id", dest="country_id", type=int)
    parser.add_argument("--list-name", dest="list_name")
    parser.add_argument("--lookback-days", dest="lookback_days", type=int)
    args = parser.parse_args(argv)
    overrides = {k: v for k, v in vars(args).items()
                 if k in ("as_of", "country_id", "list_name", "lookback_days") and v is not None}
    spark = SparkSession.builder.appName(f"mailtiming-{args.job}").getOrCreate()
    result = run(spark, args.job, args.data_dir, **overrides)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
