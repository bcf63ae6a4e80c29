"""Mobile-subscriber analyses: churn by factor, churn drivers, monthly tariff revenue and the
per-subscriber usage features shared with the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import month_start
from feedlens.operators.aggregates import correlation_ranking, rate_by_factor
from feedlens.operators.aggregates import target_drivers as drivers

USAGE_FEATURES = ["call_minutes", "messages", "internet_mb"]
DRIVER_FEATURES = ["age", "tenure_days", *USAGE_FEATURES]


def clean_text(c: str):
    """Trimmed, lower-cased text (plan names and home areas are typed inconsistently)."""
    return F.lower(F.trim(F.col(c)))


def unique_records(usage: DataFrame) -> DataFrame:
    """Usage records with exported copies, which are equal in all columns, removed. They are combined map-side."""
    return usage.select("subscriber_id", "record_id", "kind", "started_at", "amount").distinct()


def churn_factors() -> dict[str, Column]:
    return {"plan": clean_text("plan_name"), "city": clean_text("city"),
            "age_band": (F.floor(F.col("age") / 10) * 10).cast("long")}


def outcome_rate_by_factor(subscribers: DataFrame, rides: DataFrame) -> DataFrame:
    """Share of churned subscribers by their factors, and of cancelled rides by zone, weekday (1 is Monday) and
    hour; null is its own level."""
    ride_factors = {"zone": F.col("zone"), "weekday": F.weekday("created_at") + 1, "hour": F.hour("created_at")}
    churned = rate_by_factor(subscribers, F.col("churn_date").isNotNull(), churn_factors())
    cancelled = rate_by_factor(rides, F.col("status") == "cancelled", ride_factors)
    both = churned.withColumn("outcome", F.lit("churned")).unionByName(cancelled.withColumn("outcome", F.lit("cancelled")))
    return both.select("outcome", "factor", "level", F.col("rows").alias("total"), F.col("hits").alias("positives"), "rate")


def churn_rate_by_factor(subscribers: DataFrame) -> DataFrame:
    """Churn rate per level of 'plan', 'city' and 'age_band' (decades); null is its own level."""
    rates = rate_by_factor(subscribers, F.col("churn_date").isNotNull(), churn_factors())
    return rates.select("factor", "level", F.col("rows").alias("subscribers"),
                        F.col("hits").alias("churned"), F.col("rate").alias("churn_rate"))


def usage_totals(usage: DataFrame) -> DataFrame:
    """Per subscriber over all records: call minutes, message count and internet megabytes."""
    rec = unique_records(usage)
    return rec.groupBy("subscriber_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "call", F.col("amount"))), F.lit(0.0)).alias("call_minutes"),
        F.count_if(F.col("kind") == "message").cast("double").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("kind") == "internet", F.col("amount"))), F.lit(0.0)).alias("internet_mb"))


def subscriber_features(subscribers: DataFrame, usage: DataFrame, period_start) -> DataFrame:
    """One row per subscriber: ``churned`` (0/1), age, tenure in days at ``period_start``, usage
    totals (0 without records), and cleaned plan and city."""
    totals = usage_totals(usage)
    start = F.lit(str(period_start)).cast("date")
    return (subscribers.join(totals, "subscriber_id", "left")
            .select("subscriber_id",
                    F.col("churn_date").isNotNull().cast("int").alias("churned"),
                    F.col("age").cast("double").alias("age"),
                    F.datediff(start, "reg_date").cast("double").alias("tenure_days"),
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in USAGE_FEATURES],
                    clean_text("plan_name").alias("plan"), clean_text("city").alias("city")))


def churn_drivers(features: DataFrame) -> DataFrame:
    """Rank features by absolute Pearson correlation with churn (ties by name); a constant
    feature has a null correlation and ranks last."""
    return correlation_ranking(features, "churned", DRIVER_FEATURES)


def target_drivers(features: DataFrame, rides: DataFrame) -> DataFrame:
    """What tells about churn and about the fare of a completed ride, numbers and categories ranked together:
    ``target, feature, kind, n, strength, driver_rank``."""
    column = lambda names: {name: F.col(name) for name in names}
    churn = drivers(features, "churned", column(DRIVER_FEATURES), column(["plan", "city"]))
    times = {"zone": F.col("zone"), "weekday": F.weekday("created_at"), "hour": F.hour("created_at")}
    paid = rides.where((F.col("status") == "completed") & F.col("fare").isNotNull())
    fare = drivers(paid, "fare", column(["distance_km", "duration_min"]), times)
    return churn.withColumn("target", F.lit("churned")).unionByName(fare.withColumn("target", F.lit("fare"))).select(
        "target", "feature", "kind", "n", "strength", "driver_rank")


def monthly_usage(usage: DataFrame) -> DataFrame:
    """Per (subscriber, month): call minutes each rounded up to whole minutes, messages and MB."""
    rec = unique_records(usage)
    return rec.groupBy("subscriber_id", month_start("started_at").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "call", F.ceil("amount"))), F.lit(0)).cast("long").alias("minutes"),
        F.count_if(F.col("kind") == "message").cast("long").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("kind") == "internet", F.col("amount"))), F.lit(0.0)).alias("mb"))


def _over(used: str, included: str):
    return F.greatest(F.lit(0), F.col(used) - F.col(included))


def _priced_months(subscribers: DataFrame, usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Each subscriber's months with usage and the four parts of their price, null without a matching tariff."""
    subs = subscribers.select("subscriber_id", clean_text("plan_name").alias("plan_name"))
    return (monthly_usage(usage).join(subs, "subscriber_id", "left").join(F.broadcast(plans), "plan_name", "left").withColumns({
        "fee": F.col("monthly_fee"), "calls": _over("minutes", "minutes_included") * F.col("rub_per_minute"),
        "texts": _over("messages", "messages_included") * F.col("rub_per_message"),
        "internet": F.ceil(_over("mb", "mb_included") / 1024) * F.col("rub_per_gb")}))


def tariff_profit(subscribers: DataFrame, usage: DataFrame, plans: DataFrame) -> DataFrame:
    """What each tariff earns in all, from fees, calls, messages and data, and per subscriber and month. A tariff without usage has zeros."""
    parts = {"fee_revenue": "fee", "call_revenue": "calls", "message_revenue": "texts", "internet_revenue": "internet"}
    months = _priced_months(subscribers, usage, plans).where(F.col("monthly_fee").isNotNull())
    sums = months.groupBy("plan_name").agg(F.count_distinct("subscriber_id").alias("subscribers"), F.count(F.lit(1)).alias("subscriber_months"),
                                           *[F.sum(c).alias(name) for name, c in parts.items()])
    known = plans.select("plan_name").join(sums, "plan_name", "left").fillna(0)
    revenue = F.col("fee_revenue") + F.col("call_revenue") + F.col("message_revenue") + F.col("internet_revenue")
    return known.withColumn("revenue", revenue).withColumn("revenue_per_month", F.try_divide("revenue", "subscriber_months"))


def tariff_revenue(subscribers: DataFrame, usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly revenue per subscriber: the monthly fee plus overage on minutes, messages and
    data (whole GB of 1024 MB beyond the allowance). Plans match after trimming and lower-casing;
    no match gives a null revenue. The tariff book is a small fixed catalogue and is broadcast."""
    return _priced_months(subscribers, usage, plans).select(
        "subscriber_id", "month", "plan_name", "minutes", "messages", "mb",
        (F.col("fee") + F.col("calls") + F.col("texts") + F.col("internet")).alias("revenue"))


def tariff_usage_features(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Per subscriber: mean per active month of minutes, messages and MB, plus age, city and the
    cleaned plan (the label of the tariff model)."""
    per_month = monthly_usage(usage).groupBy("subscriber_id").agg(
        F.avg("minutes").alias("avg_minutes"), F.avg("messages").alias("avg_messages"),
        F.avg("mb").alias("avg_mb"))
    return (subscribers.join(per_month, "subscriber_id", "left")
            .select("subscriber_id", clean_text("plan_name").alias("plan"),
                    F.col("age").cast("double").alias("age"), clean_text("city").alias("city"),
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["avg_minutes", "avg_messages", "avg_mb"]]))

