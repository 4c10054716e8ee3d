"""Prices over time: daily tables, returns, versions of a bar, and bars that do not fit.

Bars are first reduced per symbol and day, or cut into stretches of time, so a
symbol with a large share of all bars is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.bars import VALUES

#: Bars on each side that a bar is compared with, how many it takes, and how far away they may be.
NEIGHBOURS, LEAST_NEIGHBOURS, REACH_DAYS = 5, 3, 7
#: Days whose bars of a symbol are compared in one group.
STRETCH_DAYS = 28
_DAY = 86_400


def daily_prices(history: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per symbol and UTC day; a day with saved history ignores the archive's bars.

    The two sources may cut the day into bars of different length, so they are
    never mixed within a day.  Missing values are skipped.
    """
    columns = ["symbol", "bar_ts", *VALUES]
    both = history.select(*columns, F.lit("history").alias("source")).union(archive.select(*columns, F.lit("archive")))
    when_known = lambda name: F.when(F.col(name).isNotNull(), F.col("bar_ts"))
    days = both.where(F.coalesce(*(F.col(v).cast("double") for v in VALUES)).isNotNull()).groupBy(
        "symbol", F.to_date("bar_ts").alias("day"), "source").agg(
        F.min_by("open", when_known("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", when_known("close")).alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("bars"))
    # "history" comes after "archive"
    best = days.groupBy("symbol", "day").agg(F.max_by(F.struct(*VALUES, "bars", "source"), "source").alias("best"))
    return best.select("symbol", "day", "best.*")


def daily_returns(closes: DataFrame) -> DataFrame:
    """(symbol, day, return) from (symbol, day, close): the change since the latest earlier day with a close."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    rows = closes.where("close is not null").select("symbol", "day", "close", before.alias("before"))
    return rows.where("before <> 0").select("symbol", "day", (F.col("close") / F.col("before") - 1).alias("return"))


def sector_returns(sectors: DataFrame, bars: DataFrame) -> DataFrame:
    """Unweighted mean return per sector and day; ``sectors`` has (symbol, sector)."""
    known = F.when(F.col("close").isNotNull(), F.col("bar_ts"))
    closes = bars.join(sectors.select("symbol"), "symbol", "left_semi").groupBy("symbol", F.to_date("bar_ts").alias("day")).agg(
        F.max_by("close", known).alias("close"))
    return daily_returns(closes).join(sectors, "symbol").groupBy("sector", "day").agg(
        F.count("*").alias("symbols"), F.avg("return").alias("mean_return"))


def known_versions(typed: DataFrame) -> DataFrame:
    """The values that each bar was known to have, and from when to when.

    At any time the version counts that deduplication would choose from the
    records sent so far.  A resend of the same values starts no new span.  The
    windows run over the records of one bar.
    """
    bar = Window.partitionBy("symbol", "bar_ts").orderBy("sent_ts")
    version = F.struct(F.col("ingest_ts").isNotNull(), "ingest_ts", "sent_ts", "partition", "offset", F.struct(*VALUES).alias("values"))
    known = typed.select("symbol", "bar_ts", "sent_ts", F.max(version).over(bar)["values"].alias("values")).distinct()
    before = F.lag("values").over(bar)
    first = F.row_number().over(bar) == 1
    starts = known.withColumn("starts", first | ~F.col("values").eqNullSafe(before)).where("starts")
    return starts.select("symbol", "bar_ts", F.col("sent_ts").alias("known_from"), F.lead("sent_ts").over(bar).alias("known_to"), "values.*")


def _median(values: Column) -> Column:
    """The median of an array without nulls."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def stray_bars(bars: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Bars whose close differs from the median of the closes around it by more than ``tolerance`` of that median.

    A stretch of days forms a group, together with the bars of the days next to
    it that its own bars may be compared with.
    """
    seconds = F.unix_seconds("bar_ts")
    stretch = lambda days: F.floor((seconds + days * _DAY) / (STRETCH_DAYS * _DAY))
    copies = bars.where("close > 0").select(
        "symbol", "bar_ts", "close", stretch(0).alias("own"),
        F.explode(F.array_distinct(F.array(stretch(-REACH_DAYS), stretch(0), stretch(REACH_DAYS)))).alias("stretch"))
    order = Window.partitionBy("symbol", "stretch").orderBy("bar_ts")
    side = lambda a, b: F.collect_list(F.struct("bar_ts", "close")).over(order.rowsBetween(a, b))
    near = F.filter("around", lambda n: F.abs(F.unix_micros(n["bar_ts"]) - F.unix_micros("bar_ts")) <= REACH_DAYS * _DAY * 1_000_000)
    around = copies.withColumn("around", F.concat(side(-NEIGHBOURS, -1), side(1, NEIGHBOURS))).where("own = stretch")
    judged = around.withColumn("near", F.transform(near, lambda n: n["close"])).where(F.size("near") >= LEAST_NEIGHBOURS)
    return judged.select("symbol", "bar_ts", "close", _median(F.col("near")).alias("reference")).where(
        F.abs(F.col("close") - F.col("reference")) > tolerance * F.col("reference"))


def index_levels(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Equally weighted index of each list (url) over the symbols it held at the start of each day; it starts at 100."""
    spans = members.withColumnRenamed("symbol", "member")
    start = F.col("day").cast("timestamp")
    held = (F.col("symbol") == F.col("member")) & (start >= F.col("member_from")) & (F.col("member_to").isNull() | (start < F.col("member_to")))
    days = returns.join(spans, held).groupBy("url", "day").agg(F.count("*").alias("symbols"), F.avg("return").alias("mean_return"))
    so_far = Window.partitionBy("url").orderBy("day")
    return days.withColumn("level", 100 * F.product(1 + F.col("mean_return")).over(so_far))
