"""Run one job over a folder of tables and write its result.

    python -m tidemark tidemark.plans.cdc:incremental_load /data/cdc /data/out/target_v2
    python -m tidemark tidemark.plans.statement_analytics:job_outcome_summary /data/cdc /data/out/outcomes --format csv

The job is named by module and function; it is called as ``function(spark, root)``
and its result is written to ``output`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function, e.g. tidemark.plans.cdc:incremental_load")
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; omit to use the one spark-submit sets")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)
    spark = build_session(args.master, shuffle_partitions=8 if args.master else None)
    writer = job(spark, args.root).write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
