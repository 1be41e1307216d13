"""Points in time and the periods that cover them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LAST_DAY = "9999-12-31"


def covering_periods(points: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """(key, day, n, first_start) for every distinct day of ``points`` (key,
    day) that at least one of ``periods`` (key, start, end) covers: how many do
    and the earliest start among them. Both ends belong to a period; a null end
    means it is open.

    No point is paired with a period. Starts, ends and points are reduced to one
    row for each day and swept in order, so a key costs at most the days it has.
    """
    periods = periods.select(key, "start", F.coalesce("end", F.lit(_LAST_DAY).cast("date")).alias("end")).filter("start <= end")
    days = points.select(key, "day").distinct()
    asked = days.select("*", F.lit(True).alias("asked"), F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("date").alias("first_start"))

    def events(day: str, n: int) -> DataFrame:
        rows = periods.groupBy(key, F.col(day).alias("day")).agg((F.count(F.lit(1)) * n).alias("n"), F.min("start").alias("first_start"))
        return rows.select(key, "day", F.lit(False).alias("asked"), "n", "first_start")

    # Forwards: periods begun so far. Backwards: periods that end later, or on the day itself.
    begun = Window.partitionBy(key).orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    lasting = Window.partitionBy(key).orderBy(F.desc("day"), "asked").rowsBetween(Window.unboundedPreceding, 0)
    started = events("start", 1).unionByName(asked).withColumn("begun", F.sum("n").over(begun)).filter("asked")
    ends = events("end", 1)
    total = periods.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    open_ = ends.unionByName(asked).select(key, "day", "asked", F.sum("n").over(lasting).alias("lasting"), F.min("first_start").over(lasting).alias("first_start"))
    both = started.select(key, "day", "begun").join(open_.filter("asked").drop("asked"), [key, "day"]).join(total, key)
    # Every period has begun by the day or lasts beyond it, and those that cover it do both.
    return both.withColumn("n", F.col("begun") + F.col("lasting") - F.col("total")).filter("n > 0").select(key, "day", "n", "first_start")
