"""Post recommendations: new posts for each user, chosen by what users of a similar taste have liked."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import action_is, ratio
from feedlens.operators.aggregates import time_range
from feedlens.session import materialize

EVERYONE = -1  # the list of posts by the likes of all users, beside those of the tastes 0, 1, 2...
RANKS_AT_ONCE = 1000
ROWS_AT_ONCE = 250_000  # in one task


def tasks_for(rows: int, df: DataFrame) -> int:
    """Tasks for ``rows`` short rows that are long after a join, or met by other rows there: their bytes are no measure."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_AT_ONCE))


def parts_of_frequent(likes: DataFrame, key: str) -> DataFrame:
    """Users or posts with more than ``ROWS_AT_ONCE`` likes, and the number of parts to cut these into. They are few: one per so many likes at most."""
    return F.broadcast(likes.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > ROWS_AT_ONCE).select(
        key, F.ceil(F.col("n") / ROWS_AT_ONCE).alias("parts")))


def likes_in_parts(likes: DataFrame, key: str, of: str) -> DataFrame:
    """Likes spread over tasks by ``key``, those of a frequent one also by ``of``: ``key, of, part``."""
    part = F.pmod(F.xxhash64(of), F.coalesce("parts", F.lit(1).cast("long")))
    return likes.join(parts_of_frequent(likes, key), key, "left").select(key, of, part.alias("part")).repartition(tasks_for(likes.count(), likes), key, "part")


def linked_means(likes: DataFrame, vectors: DataFrame, key: str, of: str, names: list[str]) -> DataFrame:
    """For each ``of`` (user or post) the mean of the vectors of each ``key`` (post or user) that ``likes`` links it to: ``of, *names``.

    Each part of a frequent ``key`` gets a copy of its vector: a post that everyone likes would else bring the sums of all users into one task."""
    if likes.count() <= ROWS_AT_ONCE:
        return likes.join(vectors, key).groupBy(of).agg(*[F.avg(v).alias(v) for v in names])
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1).cast("long")) - 1))
    copies = vectors.join(parts_of_frequent(likes, key), key, "left").select(key, *names, part.alias("part"))
    # one count for all sums, as these rows take most of the memory
    return likes_in_parts(likes, key, of).join(copies, [key, "part"]).groupBy(of).agg(*[(F.sum(v) / F.count(F.lit(1))).alias(v) for v in names])


def user_tastes(likes: DataFrame, tastes: int = 16, size: int = 16, seed: int = 42) -> DataFrame:
    """Groups of users with similar likes: ``user_id, taste``.

    Each post starts as a vector of random signs, weighted down the more users like it. Users take the mean of their posts, posts that of their users,
    and users again that of their posts, so users who share no post but like-minded users are near each other too. The means are sums over the
    likes that combine before their shuffle; no user's likes are gathered."""
    names = [f"v{i}" for i in range(size)]
    sign = lambda i: F.shiftright(F.xxhash64("post_id"), i).bitwiseAND(F.lit(1)) * 2 - 1
    posts = likes.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")).select("post_id", *[(sign(i) / F.sqrt("n")).alias(v) for i, v in enumerate(names)])
    mean = lambda vectors, key, of: linked_means(likes, vectors, key, of, names)
    users = mean(mean(mean(posts, "post_id", "user_id"), "user_id", "post_id"), "post_id", "user_id")
    length = F.sqrt(sum(F.col(v) ** 2 for v in names))
    vectors = materialize(users.select("user_id", F.array(*[F.coalesce(ratio(v, length), F.lit(0.0)) for v in names]).alias("vector")))
    if vectors.isEmpty():
        return vectors.select("user_id", F.lit(0).alias("taste"))
    features = vectors.select("user_id", array_to_vector("vector").alias("features"))
    return materialize(KMeans(k=tastes, seed=seed, predictionCol="taste").fit(features).transform(features).select("user_id", "taste"))


def ranked_posts(likes: DataFrame, tastes: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """Every liked post in the list of each taste whose users like it, and in that of everyone: ``taste, rank, post_id, score``.

    The score is the number of likers of the taste, plus ``smoothing`` likers who choose as all users do. Lists are ranked over all
    tasks: rows are sorted by range, numbered within their task, and moved on by the rows of the tasks before."""
    counts = materialize(likes.join(tastes, "user_id").groupBy("taste", "post_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    overall = counts.groupBy("post_id").agg((F.sum("n") * F.lit(smoothing)).alias("n")).select("post_id", (F.col("n") / total).alias("overall"))
    scores = counts.join(overall, "post_id").select("taste", "post_id", (F.col("n") + F.col("overall")).alias("score")).unionByName(
        overall.select(F.lit(EVERYONE).alias("taste"), "post_id", F.col("overall").alias("score")))
    order = ["taste", F.desc("score"), "post_id"]
    placed = materialize(scores.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("task")))
    before = Window.partitionBy("taste").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("taste", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "taste", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(parts, ["taste", "task"]).select("taste", (F.col("place") + F.col("shift")).alias("rank"), "post_id", "score")


def best_new_posts(users: DataFrame, ranked: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the highest score for each user's ``taste`` that the user has not seen (ties: smaller post id), or all if fewer:
    ``user_id, rank, post_id``.

    Of a user who has seen n posts, the first n + k entries of the taste's list and of everyone's hold the answer, so users are never paired
    with all posts: the work grows with the rows of ``seen``."""
    enough = users.join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user_id", "left").select(
        "user_id", F.explode(F.array_distinct(F.array("taste", F.lit(EVERYONE)))).alias("taste"), (F.coalesce("n", F.lit(0)) + k).alias("last"))
    # in steps, as one user may have seen most posts
    steps = enough.withColumn("start", F.explode(F.sequence(F.lit(1).cast("long"), "last", F.lit(RANKS_AT_ONCE).cast("long"))))
    entries = steps.select("user_id", "taste", F.explode(F.sequence("start", F.least("last", F.col("start") + RANKS_AT_ONCE - 1))).alias("rank"))
    tasks = tasks_for(enough.agg(F.sum("last")).first()[0] or 0, users)
    new = entries.join(ranked, ["taste", "rank"]).select("user_id", "post_id", "score").repartition(tasks, "user_id", "post_id").join(
        seen, ["user_id", "post_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "post_id")
    return (new.groupBy("user_id", "post_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "post_id"))


def hit_rate(recommended: DataFrame, later: DataFrame) -> DataFrame:
    """Of the users with a row in ``later`` (new posts that they went on to like), the share who liked one that was recommended: ``users, rate``."""
    hits = later.join(recommended.select("user_id", "post_id", F.lit(1).alias("hit")), ["user_id", "post_id"], "left")
    return hits.groupBy("user_id").agg(F.count("hit").alias("hits")).agg(
        F.count(F.lit(1)).alias("users"), ratio(F.count_if(F.col("hits") > 0), F.count(F.lit(1))).alias("rate"))


def post_recommendations(feed: DataFrame, until, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """``k`` new posts for each user with a like before ``until``, learned from the rows before it; and how good they are, judged by the rows from
    then on: ``method, users, rate``, with the most liked new posts as the method to compare with."""
    past, liked = feed.where(time_range("time", None, until)), action_is("like")
    seen = materialize(past.groupBy("user_id", "post_id").agg(F.max(liked).alias("liked")))
    likes, seen = seen.where("liked").drop("liked"), seen.drop("liked")
    tastes = user_tastes(likes)
    ranked = materialize(ranked_posts(likes, tastes))
    recommended = materialize(best_new_posts(tastes, ranked, seen, k))
    most_liked = best_new_posts(tastes.withColumn("taste", F.lit(EVERYONE)), ranked, seen, k)
    later = feed.where(time_range("time", until, None) & liked).select("user_id", "post_id").distinct().join(
        tastes, "user_id", "left_semi").join(seen, ["user_id", "post_id"], "left_anti")
    quality = [hit_rate(rows, later).select(F.lit(name).alias("method"), "users", "rate") for name, rows in {"taste": recommended, "most_liked": most_liked}.items()]
    return recommended, quality[0].unionByName(quality[1])
