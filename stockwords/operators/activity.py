"""When stocks are in the news: sessions of close headlines, silences and surges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def merge_sessions(sessions: DataFrame, minutes: int = 30) -> DataFrame:
    """Join sessions of one stock that are at most ``minutes`` apart: stock, session_start, session_end, records.

    A single headline is a session that starts and ends when it was published.
    Merged sessions can be merged again with further ones, in any order.  Days are
    merged first, so a stock with very many headlines is spread over many tasks and
    brings only a few sessions a day to the last step.
    """
    sessions = (sessions.groupBy("stock", "session_start")
                .agg(F.max("session_end").alias("session_end"), F.sum("records").cast("bigint").alias("records")))
    for keys in (["stock", "_day"], ["stock"]):
        ordered = Window.partitionBy(*keys).orderBy("session_start")
        before = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.unix_micros("session_start") - F.unix_micros(before) > minutes * 60_000_000
        sessions = (sessions.withColumn("_day", F.floor(F.unix_micros("session_start") / DAY))
                    .withColumn("_first", F.coalesce(apart, F.lit(True)).cast("int"))
                    .withColumn("_session", F.sum("_first").over(ordered))
                    .groupBy(*keys, "_session")
                    .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                         F.sum("records").cast("bigint").alias("records"))
                    .select("stock", "session_start", "session_end", "records"))
    return sessions


ARRIVALS_SCHEMA = ("stock string, at timestamp, records bigint, last_day bigint, surged boolean, silent boolean, "
                   "new_surge boolean, new_silence boolean, needed boolean")


def follow_arrivals(known: DataFrame, arrived: DataFrame, now: datetime, silence_days: int = 14, surge: int = 10) -> DataFrame:
    """Judge the arrivals of each stock after new ones came in.

    ``arrived`` has stock, at and records; none is earlier than an arrival seen
    before.  ``known`` holds the rows with ``needed`` of the previous call.
    ``now`` is the latest arrival of anything.  Per stock and arrival time the result says
    whether the records of the last 24 hours have just reached ``surge`` (new_surge), whether
    nothing followed for ``silence_days`` (new_silence), and whether the next call needs
    the row: those of the last day, and the last one of each stock.
    """
    empty = {"last_day": "bigint", "surged": "boolean", "silent": "boolean"}
    rows = (known.select("stock", "at", "records", *empty, F.lit(False).alias("_new"))
            .unionByName(arrived.select("stock", "at", "records", *(F.lit(None).cast(t).alias(c) for c, t in empty.items()), F.lit(True).alias("_new")))
            .groupBy("stock", "at").agg(F.sum("records").cast("bigint").alias("records"), F.max("_new").alias("_new"), F.max("last_day").alias("last_day"),
                                        *(F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("surged", "silent")))
            .withColumn("_at", F.unix_micros("at")))
    ordered = Window.partitionBy("stock").orderBy("_at")
    latest, quiet = F.unix_micros(F.lit(now)), silence_days * DAY
    following = F.lead("_at").over(ordered)
    return (rows.withColumn("last_day", F.when(F.col("_new"), F.sum("records").over(ordered.rangeBetween(1 - DAY, 0))).otherwise(F.col("last_day")))
            .withColumn("_before", F.coalesce(F.lag("last_day").over(ordered), F.lit(0))).withColumn("_next", following)
            .withColumn("new_surge", ~F.col("surged") & F.col("_new") & (F.col("last_day") >= surge) & (F.col("_before") < surge))
            .withColumn("new_silence", ~F.col("silent") & (F.coalesce("_next", latest) > F.col("_at") + quiet) & (latest > F.col("_at") + quiet))
            .select("stock", "at", "records", "last_day", (F.col("surged") | F.col("new_surge")).alias("surged"),
                    (F.col("silent") | F.col("new_silence")).alias("silent"), "new_surge", "new_silence",
                    (F.col("_next").isNull() | (F.col("_at") > latest - DAY)).alias("needed")))


def alarms(judged: DataFrame, silence_days: int = 14) -> DataFrame:
    """The alarms among judged arrivals: stock, kind ('surge' or 'silence'), at."""
    surge = F.when(F.col("new_surge"), F.struct(F.lit("surge").alias("kind"), F.col("at").alias("at")))
    silence = F.when(F.col("new_silence"), F.struct(
        F.lit("silence").alias("kind"), F.timestamp_micros(F.unix_micros("at") + silence_days * DAY).alias("at")))
    return (judged.where("new_surge or new_silence").select("stock", F.explode(F.array(surge, silence)).alias("_alarm"))
            .where("_alarm is not null").select("stock", "_alarm.kind", "_alarm.at"))
