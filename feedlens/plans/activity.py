"""What users do one thing after another: sessions across both logs, and replies to messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_date
from feedlens.operators.selection import value_at_rank
from feedlens.session import materialize


def user_sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user across both logs (a message belongs to its sender), split by more than ``gap_minutes`` without a row:
    ``user_id, session_start, session_end, feed_rows, messages_sent, duration_s``.

    Rows in the same slot of ``gap_minutes`` are always in one session, so each slot is first reduced to its ends and counts, before any
    shuffle. Then the slots that touch are joined. A user has no more slots than the calendar, however many rows, and no
    session is too long."""
    slot = F.window("time", f"{gap_minutes} minutes").start
    rows = lambda log, sent: log.select("user_id", "time", F.lit(sent).alias("sent"))
    slots = (rows(feed, 0).unionByName(rows(messages, 1)).groupBy("user_id", slot.alias("slot"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count_if(F.col("sent") == 0).alias("feed_rows"), F.sum("sent").alias("messages_sent")))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    apart = F.coalesce(F.col("first") > F.lag("last").over(by_time) + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    numbered = slots.withColumn("new", apart.cast("int")).withColumn("session", F.sum("new").over(by_time))
    seconds = lambda ts: F.unix_micros(F.col(ts).cast("timestamp"))
    return (numbered.groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("feed_rows").alias("feed_rows"), F.sum("messages_sent").alias("messages_sent"))
            .select("user_id", "session_start", "session_end", "feed_rows", "messages_sent",
                    ((seconds("session_end") - seconds("session_start")) / 1e6).alias("duration_s")))


def messenger_replies(messages: DataFrame, within_hours: int = 24) -> DataFrame:
    """How many messages of each day are answered, and how fast: ``event_date, messages, answered, answered_24h, median_reply_s``.

    A message is answered by the first later one in the opposite direction. Messages to system recipients (0 or less) and to oneself don't count;
    repeated rows count each. Messages of two users at the same time are counted before they are put in order, and the medians are found without
    sorting a day in one task."""
    sent = messages.where((F.col("receiver_id") > 0) & (F.col("receiver_id") != F.col("user_id")))
    forth = F.col("user_id") < F.col("receiver_id")
    times = sent.groupBy(F.least("user_id", "receiver_id").alias("a"), F.greatest("user_id", "receiver_id").alias("b"), "time").agg(
        F.count_if(forth).alias("forth"), F.count_if(~forth).alias("back"))
    later = Window.partitionBy("a", "b").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    next_one = lambda direction: F.last(F.when(F.col(direction) > 0, F.col("time")), ignorenulls=True).over(later)
    ways = F.explode(F.array(F.struct(F.col("forth").alias("n"), F.col("reply_back").alias("reply")), F.struct(F.col("back").alias("n"), F.col("reply_forth").alias("reply"))))
    micros = lambda ts: F.unix_micros(F.col(ts).cast("timestamp"))
    waits = materialize(times.withColumns({"reply_back": next_one("back"), "reply_forth": next_one("forth")}).select("time", ways.alias("way"))
                        .select(event_date("time").alias("event_date"), "time", "way.n", "way.reply").where("n > 0")
                        .groupBy("event_date", (micros("reply") - micros("time")).alias("wait")).agg(F.sum("n").alias("weight")))
    sum_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("weight"))), F.lit(0))
    days = waits.groupBy("event_date").agg(
        F.sum("weight").alias("messages"), sum_if(F.col("wait").isNotNull()).alias("answered"), sum_if(F.col("wait") <= within_hours * 3_600_000_000).alias("answered_24h"))
    middle = days.where("answered > 0").select("event_date", F.explode(F.array_distinct(F.array(
        F.expr("(answered + 1) div 2"), F.expr("(answered + 2) div 2")))).alias("rank"))
    medians = value_at_rank(waits.where("wait is not null").select("event_date", F.col("wait").cast("double").alias("value"), "weight"), ["event_date"], middle)
    return days.join(medians.groupBy("event_date").agg((F.avg("value") / 1e6).alias("median_reply_s")), "event_date", "left")
