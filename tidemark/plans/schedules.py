"""Scheduled jobs compared with the statements they submitted.

A schedule is cron text of five fields: minute, hour, day of month, month and day of
week. A field is ``*``, a number or ``*/n``; schedules of another form, and those
that name both a day of month and a day of week, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

FIELD = r"(\*|[0-9]{1,9}|\*/0*[1-9][0-9]{0,8})"
SCHEDULE = rf"\A\s*{FIELD}(\s+{FIELD}){{4}}\s*\z"


def _matches(field: Column, value: Column, lowest: int = 0) -> Column:
    """Whether a field of a schedule holds at ``value``; steps count from the field's lowest value."""
    return (F.when(field == "*", F.lit(True))
            .when(field.startswith("*/"), (value - lowest) % F.substring_index(field, "/", -1).try_cast("int") == 0)
            .otherwise(value == field.try_cast("int")))


def due_times(jobs: DataFrame, first: Column, last: Column) -> DataFrame:
    """``jobs`` with a row for each ``due_ts`` on the days from ``first`` to ``last``.

    A schedule is read once per job, which gives the job's hours and minutes; only due times become rows.
    """
    part = F.split(F.trim(F.regexp_replace("schedule", r"\s+", " ")), " ")
    minute, hour, day, month, weekday = (F.col("__part")[i] for i in range(5))
    usable = (jobs.where(F.col("schedule").rlike(SCHEDULE)).withColumn("__part", part).where((day == "*") | (weekday == "*"))
              .withColumn("__hours", F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: _matches(hour, h)))
              .withColumn("__minutes", F.filter(F.sequence(F.lit(0), F.lit(59)), lambda m: _matches(minute, m))))
    weekday = F.when(weekday.try_cast("int") == 7, F.lit("0")).otherwise(weekday)
    days = usable.withColumn("__day", F.explode(F.sequence(F.to_date(first), F.to_date(last)))).where(
        _matches(day, F.dayofmonth("__day"), 1) & _matches(month, F.month("__day"), 1)
        & _matches(weekday, F.dayofweek("__day") - 1))
    minutes = days.withColumn("__hour", F.explode("__hours")).withColumn("__minute", F.explode("__minutes"))
    due = F.col("__day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("__hour"), F.col("__minute"))
    return minutes.select(*jobs.columns, due.alias("due_ts"))


def missed_runs(catalog: DataFrame, statements: DataFrame) -> DataFrame:
    """Due times of active jobs without a statement of the job before its next due time.

    Only due times within the span of all statements count. Statements are cut down
    to one row per job and minute first, so the rows of a job are bounded by the
    minutes of the span, however many statements it submits. The next run is carried from
    later times to earlier ones, so that each row is looked at once.
    """
    span = statements.agg(F.min("submitted_ts").alias("__first"), F.max("submitted_ts").alias("__last"))
    # Jobs are dealt out before their due times become rows, so that those are made by all workers.
    parts = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    jobs = (catalog.where("active").select("job_name", "owner", "schedule").repartition(parts, "job_name")
            .crossJoin(F.broadcast(span)))
    by_time = Window.partitionBy("job_name").orderBy("due_ts")
    due = (due_times(jobs, F.col("__first"), F.col("__last")).withColumn("__next", F.lead("due_ts").over(by_time))
           .where((F.col("due_ts") >= F.col("__first")) & (F.col("__next") <= F.col("__last"))))
    minute = (F.to_date("submitted_ts").cast("timestamp_ntz")
              + F.make_dt_interval(F.lit(0), F.hour("submitted_ts"), F.minute("submitted_ts")))
    runs = statements.select("job_name", minute.alias("due_ts")).distinct().withColumn("__run", F.col("due_ts"))
    following = Window.partitionBy("job_name").orderBy(F.desc("due_ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ran = due.unionByName(runs, allowMissingColumns=True).withColumn("__run", F.min("__run").over(following))
    return ran.where(F.col("__next").isNotNull() & F.coalesce(F.col("__run") >= F.col("__next"), F.lit(True))).select(
        "job_name", "owner", "due_ts")


def missed_scheduled_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of active scheduled jobs that were due but never submitted."""
    return missed_runs(read_table(spark, root, "job_catalog"), read_table(spark, root, "sql_statements"))
