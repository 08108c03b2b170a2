"""Run one job or report over a folder of feed tables.

    python -m orderflow full_refresh /data/feeds
    python -m orderflow sales_by_country /data/feeds --show 20
    python -m orderflow customer_rfm_scores /data/feeds --output /data/out/rfm

Any public function of ``(spark, source_dir)`` in ``orderflow.plans.sales``,
``orderflow.plans.analytics`` or ``orderflow.plans.streams`` can be named.
The session comes from ``SparkSession.builder.getOrCreate()`` with the web UI
off, so master, memory and ``spark.checkpoint.dir`` are set the usual way
(spark-submit or spark-defaults).
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderflow.plans import analytics, sales, streams


def find_job(name: str):
    """The job function called ``name``, or None."""
    for module in (sales, analytics, streams):
        fn = getattr(module, name, None)
        if (inspect.isfunction(fn) and not name.startswith("_")
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]):
            return fn
    return None


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job or report name, e.g. full_refresh or sales_by_country")
    parser.add_argument("source_dir", help="folder holding the five feed tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job: {args.job}")
    spark = (SparkSession.builder.appName(f"orderflow {args.job}")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    result = job(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
