"""How the service is used: active users over any days, lost events, shared accounts and central artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.features import USER, is_play
from churnlens.session import join_path, run_folder

DAY = 86400
#: A sketch has two to the power of so many registers, which gives a standard error below 1%.
SKETCH_BITS = 14


# ------------------------------------------------------------ active users

def daily_user_sketches(log: DataFrame) -> DataFrame:
    """Rows (day, users): a mergeable summary of each day's distinct users, of bounded size."""
    return log.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg(USER, F.lit(SKETCH_BITS)).alias("users"))


def rolling_active_users(sketches: DataFrame, ranges: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct users of the days that end with each day, for ranges of several lengths, from stored sketches.

    Every date from the first to the last has a row. Each range is merged from
    its days' sketches, so a user who is active on several days counts once.
    """
    days = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null") \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    for size in ranges:
        merged = sketches.select("users", F.explode(F.sequence("day", F.date_add("day", size - 1))).alias("day")) \
            .groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias(f"users_{size}d"))
        days = days.join(merged, "day", "left")
    return days.select("day", *(F.coalesce(f"users_{x}d", F.lit(0.0)).alias(f"users_{x}d") for x in ranges))


# ------------------------------------------------------------- lost events

def lost_events(events: DataFrame) -> DataFrame:
    """Rows (day, sessions, incomplete_sessions, events, lost_events, loss_rate): gaps in the sessions that began on each day.

    Events of a session are numbered, so missing numbers between its first and
    last one are events that never arrived. ``events`` may repeat.
    """
    places = events.where("itemInSession is not null").groupBy(USER, "sessionId", "itemInSession").agg(F.min("ts").alias("ts"))
    sessions = places.groupBy(USER, "sessionId").agg(
        F.to_date(F.min("ts")).alias("day"), F.count("*").alias("events"),
        (F.max("itemInSession") - F.min("itemInSession") + 1 - F.count("*")).alias("lost"))
    return sessions.groupBy("day").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("lost") > 0).alias("incomplete_sessions"),
        F.sum("events").alias("events"), F.sum("lost").alias("lost_events")) \
        .withColumn("loss_rate", F.col("lost_events") / (F.col("events") + F.col("lost_events")))


# --------------------------------------------------------- shared accounts

def shared_accounts(log: DataFrame) -> DataFrame:
    """Rows (user_id, max_parallel, shared_seconds, playing_seconds) of users whose sessions play songs at once.

    Plays are cut at midnight, and every day of a user is swept by itself, so a
    heavy user's plays never meet in one task. Plays of one session that overlap
    count once; plays that only touch do not overlap.
    """
    # Rows move once, by user and day, which suits all steps but the last sums. A task sorts its plays and then their
    # turns, so there are twice the usual tasks, and a given number is not merged by size.
    tasks = 2 * int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    begin = F.unix_seconds("ts").cast("double")
    plays = log.where(is_play() & (F.col("length") > 0)) \
        .select(F.col(USER).alias("user_id"), "sessionId", begin.alias("a"), (begin + F.col("length")).alias("b")) \
        .withColumn("day", F.explode(F.sequence(F.floor(F.col("a") / DAY), F.floor(F.col("b") / DAY)))) \
        .withColumns({"a": F.greatest("a", F.col("day") * F.lit(float(DAY))), "b": F.least("b", (F.col("day") + 1) * F.lit(float(DAY)))}) \
        .where("a < b").repartition(tasks, "user_id", "day")
    in_session = Window.partitionBy("user_id", "day", "sessionId").orderBy("a")
    played_to = F.max("b").over(in_session.rowsBetween(Window.unboundedPreceding, -1))
    runs = plays.withColumn("a", F.greatest("a", F.coalesce(played_to, "a"))).where("a < b")  # each moment of a session once
    turns = runs.select("user_id", "day", F.explode(F.array(
        F.struct(F.col("a").alias("t"), F.lit(1).alias("change")), F.struct(F.col("b").alias("t"), F.lit(-1).alias("change")))).alias("x")) \
        .select("user_id", "day", "x.*")
    in_day = Window.partitionBy("user_id", "day").orderBy("t")  # turns of the same moment count together
    spans = turns.select("user_id", F.sum("change").over(in_day).alias("playing"), (F.lead("t").over(in_day) - F.col("t")).alias("seconds"))
    return spans.where("playing > 0").groupBy("user_id").agg(
        F.max("playing").cast("int").alias("max_parallel"),
        F.sum(F.when(F.col("playing") > 1, F.col("seconds"))).alias("shared_seconds"), F.sum("seconds").alias("playing_seconds")) \
        .where("max_parallel > 1")


# ---------------------------------------------------------- central artists

def heard_artists(log: DataFrame) -> DataFrame:
    """The distinct (user_id, artist) pairs of plays."""
    return log.where(is_play() & F.col("artist").isNotNull()).select(F.col(USER).alias("user_id"), "artist").distinct()


def artist_influence(heard: DataFrame, follow: float = 0.85, precision: float = 5e-4) -> DataFrame:
    """Rows (artist, influence, listeners): how often an endless walk between artists ends at each, 1 on average.

    A step goes from an artist to one of its listeners and on to an artist they
    heard; now and then it starts anew anywhere. The walk passes over the users,
    so no pairs of artists are ever formed. Steps are repeated until no influence
    can still change by more than ``precision`` of it, and each is written.
    """
    spark: SparkSession = heard.sparkSession
    folder = run_folder(spark, "artist_influence")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return spark.read.schema(df.schema).parquet(join_path(folder, name))

    heard = saved(heard, "heard")
    taste = saved(heard.groupBy("user_id").agg(F.count("*").alias("artists")), "taste")
    ranks = heard.groupBy("artist").agg(F.count("*").alias("listeners"))
    size = ranks.agg(F.count("*"), F.sum("listeners")).first()
    # Without new starts, the walk would end at an artist in proportion to its listeners.
    ranks = saved(ranks.withColumns({"influence": F.col("listeners") * F.lit(float(size[0] or 0)) / F.lit(size[1] or 1),
                                     "change": F.lit(1.0)}), "step-0")
    step, rest = 0, 1.0 if size[0] else 0.0
    while rest > precision:
        by_user = heard.join(ranks.select("artist", (F.col("influence") / F.col("listeners")).alias("part")), "artist") \
            .groupBy("user_id").agg(F.sum("part").alias("part")).join(taste, "user_id") \
            .select("user_id", (F.col("part") / F.col("artists")).alias("part"))
        reached = heard.join(by_user, "user_id").groupBy("artist").agg(F.sum("part").alias("part"))
        influence = (1 - follow) + follow * F.col("part")
        step += 1
        ranks = saved(ranks.join(reached, "artist").select(
            "artist", "listeners", influence.alias("influence"), (F.abs(influence - F.col("influence")) / influence).alias("change")),
            f"step-{step}")
        most = ranks.agg(F.max("change"), F.max("influence")).first()
        rest = most[0] * most[1] / (1 - follow)  # all later changes together are smaller, relative to each influence
    return ranks.select("artist", "influence", "listeners")
