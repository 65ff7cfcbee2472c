"""Operators over ranges of time and space: distinct counts, as-of joins, sessions, neighbours.

Rows of one key may be very many. Each operator first sums up or orders rows within a key and a day,
and then only looks across days at what is left of them, so no key is handled in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.places import cube, distance_km, touching_cubes
from orderlake.sources.storage import new_run_dir

DAY = 86_400_000_000


def distinct_between(visits: DataFrame, who: str, day: str) -> DataFrame:
    """(``from_day``, ``to_day``, ``n``): distinct ``who`` with a row from one day through another.

    Days are the dates found in the rows; rows with a NULL don't count. In a range everyone is
    counted on their first day there. Someone who came on a day, and last before that on an earlier
    one, has it as first day in the ranges that begin after the earlier day. So people are summed up
    by these two days, and all ranges follow from those sums, whose number only depends on the calendar.
    """
    spark = visits.sparkSession
    path = f"{new_run_dir(spark, 'distinct_between')}/pairs"
    days = visits.select(F.col(who).alias("who"), F.col(day).alias("to_day")).dropna().distinct()
    before = F.lag("to_day").over(Window.partitionBy("who").orderBy("to_day"))
    days.withColumn("before", before).groupBy("to_day", "before").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    pairs = spark.read.parquet(path)

    calendar = [r.to_day for r in pairs.select("to_day").distinct().orderBy("to_day").collect()]
    after = spark.createDataFrame(list(zip([None, *calendar], calendar)), "before date, from_day date")
    came = pairs.join(F.broadcast(after), pairs["before"].eqNullSafe(after["before"])).select("to_day", "from_day", "n")
    begins = F.filter(F.array(*map(F.lit, calendar)).cast("array<date>"), lambda d: d <= F.col("to_day"))
    ranges = pairs.select("to_day").distinct().select("to_day", F.explode(begins).alias("from_day"))
    first_there = F.sum("n").over(Window.partitionBy("to_day").orderBy("from_day"))
    counted = ranges.join(came, ["to_day", "from_day"], "left").select("from_day", "to_day", first_there.alias("n"))
    total = F.sum("n").over(Window.partitionBy("from_day").orderBy("to_day"))
    return counted.select("from_day", "to_day", F.coalesce(total, F.lit(0)).alias("n"))


def latest_before(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``rows`` with ``latest``: time and value of the key's last row strictly before each one.

    Rows without a value are no such row; of several at the last time the highest value counts.
    ``latest`` is NULL where there is none, and for rows with a NULL key or time. Within a day rows
    are ordered directly; the last value of earlier days comes from one row per key and day.
    """
    at = F.unix_micros(time)
    known = F.col(value).isNotNull() & F.col(key).isNotNull() & at.isNotNull()
    found = F.when(known, F.struct(F.col(time).alias("time"), F.col(value).alias("value")))
    timed = rows.withColumns({"_at": at, "_day": F.floor(at / DAY), "_found": found})
    by_day = timed.groupBy(key, "_day").agg(F.max("_found").alias("_last"))
    earlier = F.max("_last").over(Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    carried = by_day.select(F.col(key).alias("_key"), F.col("_day").alias("_of"), earlier.alias("_carried"))
    same_day = F.max("_found").over(Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1))
    joined = timed.withColumn("_same", same_day).join(carried, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_of")), "left")
    return joined.select(*rows.columns, F.when(F.col("_at").isNotNull(), F.coalesce("_same", "_carried")).alias("latest"))


def sessions(events: DataFrame, who: str, time: str, gap: Column) -> DataFrame:
    """(``who``, ``session_start``, ``session_end``, ``events``): rows no more than ``gap`` apart.

    Rows with a NULL in either column belong to no session. Sessions are built per day first and
    joined across days where the gap allows it, so they may last any time.
    """

    def merged(parts: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("start")
        begins = F.coalesce(F.col("start") > F.lag("end").over(order) + gap, F.lit(True)).cast("int")
        numbered = parts.withColumn("_begins", begins).withColumn("_number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        sums = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events")]
        return numbered.groupBy(*within, "_number").agg(*sums).drop("_number")

    moments = events.where(F.col(who).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(who).alias("who"), F.col(time).alias("start"))
    moments = moments.agg(F.count(F.lit(1)).alias("events")).withColumns({"end": F.col("start"), "day": F.to_date("start")})
    found = merged(merged(moments, "who", "day"), "who")
    return found.select(F.col("who").alias(who), F.col("start").alias("session_start"), F.col("end").alias("session_end"), "events")


def places_within(places: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """(``a``, ``b``, ``km``) for every place of ``places`` and of ``others`` at most ``km`` apart.

    Both have columns ``name`` and ``place`` (``lat`` and ``lng`` in degrees). Space is cut into
    cubes, and only places in touching ones are compared.
    """
    near = others.select(F.col("name").alias("b"), F.col("place").alias("q"), F.explode(touching_cubes(cube("place", km))).alias("cube"))
    pairs = places.select(F.col("name").alias("a"), F.col("place").alias("p"), cube("place", km).alias("cube")).join(near, "cube")
    return pairs.select("a", "b", distance_km("p", "q").alias("km")).where(F.col("km") <= km)
