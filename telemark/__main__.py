"""Run one report or job from the command line and print its result.

    python -m telemark plans.linear:logistic_campaign_job /data/bank [rows]

The first argument names a function ``(spark, tables_dir)`` inside the
package as ``module:function``; the session comes from the usual Spark
configuration (spark-submit options or spark-defaults).
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    target, tables_dir = argv[0], argv[1]
    rows = int(argv[2]) if len(argv) > 2 else 20
    module_name, _, func_name = target.partition(":")
    func = getattr(importlib.import_module(f"telemark.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"telemark {target}").getOrCreate()
    func(spark, tables_dir).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
