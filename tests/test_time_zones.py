"""Results do not depend on the session time zone (timestamps are local date-times)."""

from tidemark.plans import log_analytics, statement_analytics


def test_hour_and_day_buckets_ignore_the_session_time_zone(spark, data_dir):
    root = f"{data_dir}/odd"
    jobs = (statement_analytics.hourly_statement_load, log_analytics.change_volume_daily, log_analytics.dormant_keys)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [sorted(map(tuple, job(spark, root).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["Asia/Kolkata"]
