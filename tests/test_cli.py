"""The command-line runner writes a job's result."""

from tidemark.__main__ import main
from tidemark.session import fresh_location


def test_runner_writes_the_result(spark, data_dir):
    out = fresh_location(spark, "cli")
    main(["tidemark.plans.cdc:target_watermark", f"{data_dir}/sf0.001", out, "--master", "local[2]"])
    got = spark.read.parquet(out).collect()
    assert len(got) == 1 and got[0]["target_watermark"] is not None
