"""Upserts of delivered events into the clean log and the user tables.

The merged state is defined declaratively (a keyed aggregate that keeps the
last delivered version of each key), so it is order-independent and merging
the same deliveries again changes nothing. ``replace_partitions`` applies a
result to a Parquet table by overwriting only the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.timefns import cohort_month
from churnlens.operators.common import DEFAULT_BROADCAST_ROWS
from churnlens.operators.features import USER, latest_order, user_feature_matrix
from churnlens.operators.journeys import written
from churnlens.schema import CLEAN_COLUMNS
from churnlens.session import delete_own, join_path, path_exists

EVENT_IDENTITY = ["userId", "sessionId", "itemInSession", "raw_ts"]


def tag_source(clean: DataFrame, source: str, raw_ts: str = "raw_ts") -> DataFrame:
    """Clean rows with their source and delivery order (listen_log before log_lines)."""
    has_file = "file_name" in clean.columns
    return clean.select(
        *CLEAN_COLUMNS, F.col(raw_ts).alias("raw_ts"), F.lit(source).alias("source"),
        F.lit(1 if source == "log_lines" else 0).alias("_priority"),
        (F.col("file_name") if has_file else F.lit(None).cast("string")).alias("_file"),
        (F.col("line_no") if has_file else F.lit(None).cast("bigint")).alias("_line"))


def merge_events(tagged: DataFrame) -> DataFrame:
    """One row per event identity, keeping the last delivered version.

    A delivered line beats the log, then the larger file name, then the larger
    line number; equal rows collapse. The aggregate is keyed on the full
    identity, so a heavy user's events spread over many keys. Rows that
    ``in_time_order`` dealt out are not shuffled again.
    """
    value_cols = [c for c in CLEAN_COLUMNS if c not in ("userId", "sessionId", "itemInSession")]
    tags = ["source", "_priority", "_file", "_line"]
    latest = F.max(F.struct("_priority", "_file", "_line", *value_cols, "source"))
    merged = tagged.groupBy(*EVENT_IDENTITY).agg(latest.alias("r"))
    return merged.select(*[F.col(c) if c in EVENT_IDENTITY else F.col(f"r.{c}") for c in CLEAN_COLUMNS],
                         "raw_ts", *[F.col(f"r.{t}") for t in tags])


#: Events that a task merges at once, about.
EVENTS_PER_TASK = 250_000
#: Days that a task writes at once while it loads a log; it sorts the events of any further days.
OPEN_FILES = 100


def in_time_order(events: DataFrame, raw_ts: str = "raw_ts") -> DataFrame:
    """Deal events to tasks by time, so that one shuffle serves both the merge and the write by day.

    All versions of an event meet in one task, and a task holds few days. Tasks
    grow in number and not in size, so a larger log needs no more memory.
    """
    return events.repartitionByRange(_tasks(events), raw_ts, "sessionId", "itemInSession")


def _tasks(events: DataFrame) -> int:
    return -(-events.count() // EVENTS_PER_TASK) or 1


def load_events(spark: SparkSession, target: str, tagged: DataFrame) -> None:
    """Merge tagged events and write them by day, moving only those that may have several versions.

    Hashes of the identities are shuffled first and tell which events these are.
    All others are written by the tasks that read them. A log in which more
    events repeat than can be broadcast is merged whole, with the same result.
    """
    hashed = tagged.withColumn("_hash", F.xxhash64(*EVENT_IDENTITY))
    repeated = written(hashed.select("_hash").repartition(_tasks(tagged), "_hash")
                       .groupBy("_hash").count().where("count > 1").select("_hash"), "repeated_events")
    if repeated.count() > DEFAULT_BROADCAST_ROWS:
        write_events(spark, target, merge_events(in_time_order(tagged)))
        return
    several = written(hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash"), "event_versions")
    once = hashed.join(F.broadcast(repeated), "_hash", "left_anti").drop("_hash")
    merged = once.unionByName(merge_events(in_time_order(several)))
    write_events(spark, target, merged, open_files=OPEN_FILES)


def write_events(spark: SparkSession, target: str, merged: DataFrame, open_files: int = 0) -> None:
    """Write merged events over the days of ``target`` that they hold.

    A task sorts its events by day, unless it may keep ``open_files`` files open.
    """
    _overwrite_partitions(spark, merged.withColumn("event_day", F.to_date("ts")), target, ["event_day"], open_files)


def _stage(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` beside ``target`` and read it back, cutting its lineage to ``target``.

    A table cannot be overwritten by a plan that still reads it, so merged
    partitions are materialised first.
    """
    import uuid
    staging = f"{target.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    return spark.read.parquet(staging), staging


def upsert_events(spark: SparkSession, target: str, tagged_updates: DataFrame) -> None:
    """Merge tagged delivery rows into an event table partitioned by ``event_day``.

    Only the days that the deliveries touch are read, merged and rewritten.
    They are few, so the scan is given them as values and skips other partitions.
    """
    cols = CLEAN_COLUMNS + ["raw_ts", "source", "_priority", "_file", "_line"]
    updates, staging = _stage(spark, tagged_updates.select(*cols), target)
    days = [r[0] for r in updates.select(F.to_date("ts")).distinct().collect()]
    current = spark.read.parquet(target).where(F.col("event_day").isin(days))
    combined = current.select(*cols).unionByName(updates)
    # Days are replaced after all tasks have ended, so the plan may still read them.
    write_events(spark, target, merge_events(in_time_order(combined)))
    delete_own(spark, staging)


#: Default number of hash buckets that keyed user tables are partitioned into.
USER_BUCKETS = 16

#: Session setting for the bucket count of new tables. Large tables want thousands of
#: buckets, so an upsert rewrites a small share. A table keeps its count for life: it
#: is the value of the table's outer partition column.
USER_BUCKETS_CONF = "churnlens.user.buckets"


def user_buckets(spark: SparkSession) -> int:
    """Bucket count for keyed user tables: the session setting, else the default."""
    value = int(spark.conf.get(USER_BUCKETS_CONF, str(USER_BUCKETS)))
    if value < 1:
        raise ValueError(f"{USER_BUCKETS_CONF} must be a positive integer, got {value}")
    return value


def user_bucket(col: str = "user_id", buckets: int = USER_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


BUCKET_COLUMNS = ["_buckets", "_bucket"]


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("_buckets", F.lit(buckets)).withColumn("_bucket", user_bucket(buckets=buckets))


def stored_buckets(spark: SparkSession, target: str) -> int:
    """The bucket count that a stored user table was written with."""
    return spark.read.parquet(target).select("_buckets").first()[0]


def write_keyed(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Write a new per-user table partitioned by a hash bucket of ``user_id``."""
    replace_partitions(spark, _bucketed(df, user_buckets(spark)), target, BUCKET_COLUMNS)


def has_seed(spark: SparkSession, target: str) -> bool:
    """Whether a first version of a per-user table was written to its end."""
    return path_exists(spark, join_path(f"{target.rstrip('/')}_seeded", "_SUCCESS"))


def seed_keyed(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Write the first version of a per-user table, and then a mark that it is whole.

    A job that stopped while it wrote finds no mark, and writes the table again.
    Without rows there is no table and no mark yet.
    """
    write_keyed(spark, df, target)
    if path_exists(spark, join_path(target, f"{BUCKET_COLUMNS[0]}={user_buckets(spark)}")):
        spark.range(1).write.mode("overwrite").parquet(f"{target.rstrip('/')}_seeded")


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop(*BUCKET_COLUMNS)


def _touched_buckets(spark: SparkSession, target: str, users: DataFrame) -> tuple[int, DataFrame]:
    """The table's bucket count, and the stored rows of the buckets that hold any of ``users``."""
    buckets = stored_buckets(spark, target)
    own = [r[0] for r in users.select(user_bucket(buckets=buckets)).distinct().collect()]
    return buckets, read_keyed(spark, target) if len(own) == buckets else \
        spark.read.parquet(target).where(F.col("_bucket").isin(own)).drop(*BUCKET_COLUMNS)


def replace_users(spark: SparkSession, target: str, touched: DataFrame, fresh: DataFrame) -> None:
    """Replace the stored rows of ``touched`` users by ``fresh`` ones; the first rows make the table."""
    if has_seed(spark, target):
        _replace_users(spark, target, touched, fresh)
    else:
        seed_keyed(spark, fresh, target)


def _replace_users(spark: SparkSession, target: str, touched: DataFrame, fresh: DataFrame) -> None:
    """Rewrite the buckets of touched users: kept rows of others plus fresh rows."""
    buckets, current = _touched_buckets(spark, target, touched)
    kept = current.join(touched, "user_id", "left_anti")
    staged, staging = _stage(spark, _bucketed(kept.unionByName(fresh), buckets), target)
    replace_partitions(spark, staged, target, BUCKET_COLUMNS)
    delete_own(spark, staging)


def events_of(events: DataFrame, users: DataFrame) -> DataFrame:
    """The events of some users, or all events if the users are too many to broadcast.

    Dropping others' events before any shuffle makes a refresh cost what its users
    cost. Aggregates of the result still have to be limited to the users.
    """
    few = users.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS
    return events.join(F.broadcast(users.withColumnRenamed("user_id", USER)), USER, "left_semi") if few else events


def upsert_user_features(spark: SparkSession, target: str, history: DataFrame,
                         delivered: DataFrame) -> None:
    """Recompute and replace the stored rows of users that ``delivered`` touches.

    No raw events are shuffled by user, so a heavy user never meets in one task.
    """
    touched = delivered.select(F.col(USER).alias("user_id")).distinct()
    combined = history.select(*CLEAN_COLUMNS).unionByName(delivered.select(*CLEAN_COLUMNS))
    fresh = user_feature_matrix(events_of(combined, touched)).join(touched, "user_id", "left_semi")
    _replace_users(spark, target, touched, fresh)


PROFILE_VALUES = {"level": "level", "gender": "gender", "location": "location",
                  "user_agent": "userAgent"}


def profile_state(events: DataFrame) -> DataFrame:
    """Mergeable per-user profile state.

    Each profile value is kept inside its latest-row ordering struct, so two
    states merge with ``min`` and the result does not depend on the order in
    which rows arrive. Aggregates of text sort their input, so they only get the
    rows of each user's latest moment; all others pass through numbers alone.
    """
    events = events.withColumn("_age", F.coalesce(-F.unix_micros("ts"), F.lit(-2**63)))  # as ``latest_order`` ranks times
    times = written(events.groupBy(F.col(USER).alias("user_id"))
                    .agg(F.min("_age").alias("_latest"), F.min("registration").alias("first_registration"),
                         F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")), "profile_times")
    latest = times.select("user_id", "_latest")
    if latest.count() <= DEFAULT_BROADCAST_ROWS:
        latest = F.broadcast(latest)
    values = (events.join(latest, F.col(USER).eqNullSafe(F.col("user_id")) & (F.col("_age") == F.col("_latest")), "left_semi")
              .groupBy(F.col(USER).alias("_user"))
              .agg(*[F.min(latest_order(F.col(src))).alias(f"{name}_k") for name, src in PROFILE_VALUES.items()]))
    return (times.join(values, F.col("user_id").eqNullSafe(F.col("_user")))
            .select("user_id", *[f"{name}_k" for name in PROFILE_VALUES], "first_registration", "first_ts", "last_ts"))


def merge_profile_states(states: DataFrame) -> DataFrame:
    return (states.groupBy("user_id")
            .agg(*[F.min(f"{name}_k").alias(f"{name}_k") for name in PROFILE_VALUES],
                 F.min("first_registration").alias("first_registration"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def profiles_from_state(state: DataFrame) -> DataFrame:
    return state.select("user_id", *[F.col(f"{name}_k.v").alias(name) for name in PROFILE_VALUES],
                        cohort_month("first_registration").alias("cohort"), "first_ts", "last_ts")


def user_profiles(events: DataFrame) -> DataFrame:
    """One current profile per user: latest tier, gender, location and agent, with cohort."""
    return profiles_from_state(profile_state(events))


def upsert_profiles(spark: SparkSession, target: str, events: DataFrame) -> None:
    """Merge the profile state of ``events`` into a stored, bucketed profile table."""
    upsert_states(spark, target, profile_state(events), merge_profile_states)


def upsert_states(spark: SparkSession, target: str, update: DataFrame,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge per-user states into a stored table; only the buckets of these users are rewritten.

    ``merge`` combines all states of a user into one and must not mind repeats,
    so an update that is applied again after a failure changes nothing.
    """
    if not _exists(spark, target):
        write_keyed(spark, merge(update), target)
        return
    buckets, current = _touched_buckets(spark, target, update)
    staged, staging = _stage(spark, _bucketed(merge(current.unionByName(update)), buckets), target)
    replace_partitions(spark, staged, target, BUCKET_COLUMNS)
    delete_own(spark, staging)


def read_profiles(spark: SparkSession, target: str) -> DataFrame:
    return profiles_from_state(read_keyed(spark, target))


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str,
                       partition_by: Iterable[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for.

    The rows are rebalanced on the partition columns first, so each output
    partition is written by few tasks: adaptive execution coalesces small
    partitions and splits large ones, instead of every task writing a small
    file into every partition.
    """
    parts = list(partition_by)
    _overwrite_partitions(spark, df.hint("rebalance", *parts), path, parts)


def _overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, parts: list[str], open_files: int = 0) -> None:
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    if open_files:
        settings["spark.sql.maxConcurrentOutputFileWriters"] = str(open_files)
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.mode("overwrite").partitionBy(*parts).parquet(path)
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
