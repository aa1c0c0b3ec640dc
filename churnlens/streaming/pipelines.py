"""Structured Streaming jobs over delivered log lines.

Every job reads delivered (file_name, line_no, line) rows with the file
source and writes through ``foreachBatch``. Each micro-batch goes through the
delivery ledger that batch ingestion uses: it applies only lines that no
finished attempt processed, and reads only the ledger of the batch's arrival
days. A batch replayed after a failure therefore repeats nothing and loses
nothing, and no streaming state grows with the data.

Aggregating jobs write per-batch partial aggregates at a fine grain; the
current table merges the partials with sums, minima and maxima, so late
events, however late, update their own keys.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.cleaning import clean_log
from churnlens.operators.features import USER, is_cancel, is_play, user_feature_matrix
from churnlens.operators.ingest import LINE_KEYS, DeliveryLedger, ingest_tables
from churnlens.operators.modeling import model_frame, score_users
from churnlens.operators.upserts import events_of, has_seed, read_keyed, replace_users, seed_keyed, upsert_states
from churnlens.schema import CLEAN_COLUMNS, LOG_LINES_SCHEMA
from churnlens.session import join_path, path_exists
from churnlens.sources.json_lines import good_lines, parse_log_lines


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def clean_rows(lines: DataFrame) -> DataFrame:
    """Parsed and cleaned rows with their file_name and line_no (stateless)."""
    return clean_log(good_lines(parse_log_lines(lines)), keep=LINE_KEYS)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _run(query_df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append", available_now: bool = True,
         processing_time: str | None = None) -> StreamingQuery:
    writer = (query_df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ ingest

def start_ingest(spark: SparkSession, source: str, folder: str, max_files_per_trigger=None,
                 available_now: bool = True) -> StreamingQuery:
    """Continuously parse delivered lines into ``folder``/clean and ``folder``/quarantine.

    Exactly-once per (file_name, line_no) comes from a ledger of processed
    line keys kept beside the tables, not from streaming state, so memory
    does not grow with the number of lines ever delivered.
    """
    ledger = DeliveryLedger(spark, folder)
    return _run(line_stream(spark, source, max_files_per_trigger),
                lambda batch, _: ledger.apply(batch, ingest_tables),
                join_path(folder, "checkpoint"), available_now=available_now)


def ingested_rows(spark: SparkSession, folder: str) -> DataFrame:
    return DeliveryLedger(spark, folder).table("clean").select(*CLEAN_COLUMNS, *LINE_KEYS)


# -------------------------------------------------------------- aggregates


def start_partials(spark: SparkSession, source: str, folder: str,
                   partial: Callable[[DataFrame], DataFrame], max_files_per_trigger=None,
                   available_now: bool = True) -> StreamingQuery:
    """Maintain an aggregate as per-batch partial aggregates of new lines.

    Each micro-batch cleans the lines that are new to the ledger, aggregates
    them with ``partial`` and adds the result to ``folder``/partials. The
    current table merges all partials; late events simply add a partial for
    their old key. No streaming state grows with the data: progress is the
    checkpoint, and the aggregation state is the partials table.
    """
    ledger = DeliveryLedger(spark, folder)
    return _run(line_stream(spark, source, max_files_per_trigger),
                lambda batch, _: ledger.apply(batch, lambda fresh: {"partials": partial(clean_rows(fresh))}),
                join_path(folder, "checkpoint"), available_now=available_now)


def read_partials(spark: SparkSession, folder: str) -> DataFrame:
    return DeliveryLedger(spark, folder).table("partials")


def merged_user_day_sessions(partials: DataFrame) -> DataFrame:
    """Per-user daily table from (user, day, session) partials."""
    per_session = (partials.groupBy("user_id", "day", "session_id")
                   .agg(F.sum("events").alias("events"), F.sum("plays").alias("plays"),
                        F.sum("listen_seconds").alias("listen_seconds")))
    return (per_session.groupBy("user_id", "day")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.sum("plays").cast("bigint").alias("plays"),
                 F.count(F.lit(1)).alias("sessions"),
                 F.sum("listen_seconds").alias("listen_seconds")))


def merged_session_spans(partials: DataFrame) -> DataFrame:
    merged = (partials.groupBy("user_id", "session_id")
              .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                   F.sum("events").cast("bigint").alias("events"),
                   F.sum("plays").cast("bigint").alias("plays")))
    return merged.select("user_id", "session_id", "start_ts", "end_ts",
                         (F.unix_seconds("end_ts") - F.unix_seconds("start_ts")).alias("duration_s"),
                         "events", "plays")


def merged_artist_hours(partials: DataFrame) -> DataFrame:
    per_listener = (partials.groupBy("artist", "hour", "user_id")
                    .agg(F.sum("plays").alias("plays")))
    return (per_listener.groupBy("artist", "hour")
            .agg(F.sum("plays").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("listeners")))


def user_day_session_aggregate(events: DataFrame) -> DataFrame:
    """Running counts per (user, day, session); the daily table rolls sessions up."""
    return (events.groupBy(F.col("userId").alias("user_id"), F.to_date("ts").alias("day"),
                           F.col("sessionId").alias("session_id"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_play()).alias("plays"),
                 F.sum(F.when(is_play(), F.col("length"))).alias("listen_seconds")))


def session_span_aggregate(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("events"), F.count_if(is_play()).alias("plays")))


def artist_hour_listener_aggregate(events: DataFrame) -> DataFrame:
    """Running plays per (artist, hour, listener); the hourly table rolls listeners up."""
    plays = events.where(is_play() & F.col("artist").isNotNull())
    return (plays.groupBy("artist", F.date_trunc("hour", "ts").alias("hour"), F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays")))


def churn_label_aggregate(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.col("userId").alias("user_id"))
            .agg(F.max(F.when(is_cancel(), 1).otherwise(0)).cast("int").alias("churned"),
                 F.min(F.when(is_cancel(), F.col("ts"))).alias("first_cancel_ts"),
                 F.max("ts").alias("last_event_ts")))


def churn_labels(rows: DataFrame) -> DataFrame:
    """Merge label rows (initial state and stream updates); labels only ever rise."""
    return (rows.groupBy("user_id")
            .agg(F.max("churned").cast("int").alias("churned"),
                 F.min("first_cancel_ts").alias("first_cancel_ts"),
                 F.max("last_event_ts").alias("last_event_ts")))


def start_label_updates(spark: SparkSession, source: str, folder: str, target: str,
                        max_files_per_trigger=None) -> StreamingQuery:
    """Upsert the per-user churn label table at ``target`` from every micro-batch.

    Merging the same events again changes nothing, so a replayed batch or a
    repeated delivery needs no ledger. Only the buckets of touched users are
    rewritten.
    """
    return _run(line_stream(spark, source, max_files_per_trigger),
                lambda batch, _: upsert_states(spark, target, churn_label_aggregate(clean_rows(batch)), churn_labels),
                join_path(folder, "checkpoint"))


# ------------------------------------------------------------------ alerts


def start_alerts(spark: SparkSession, source: str, folder: str, max_files_per_trigger=None,
                 available_now: bool = True) -> StreamingQuery:
    """Append one alert per new cancellation identity to ``folder``/alerts.

    A micro-batch's cancellations are deduplicated among themselves and
    against the alerts of earlier batches (a small table: one row per
    cancellation), so a re-delivered or replayed event never alerts twice.
    """
    lines = line_stream(spark, source, max_files_per_trigger)
    path = join_path(folder, "alerts")
    keys = ["user_id", "session_id", "item_in_session", "cancelled_at"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        alerts = first_alert_per_identity(cancellation_rows(clean_rows(batch)))
        if path_exists(spark, path):
            earlier = spark.read.parquet(path).where(F.col("batch_id") < F.lit(batch_id)).select(*keys)
            alerts = alerts.join(earlier, keys, "left_anti")
        _write_batch_partition(alerts, path, batch_id)

    return _run(lines, sink, join_path(folder, "checkpoint"), available_now=available_now)


def cancellation_rows(events: DataFrame) -> DataFrame:
    tenure = F.floor((F.unix_seconds("ts") - F.unix_seconds("registration")) / F.lit(86400))
    return events.where(is_cancel()).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), F.col("ts").alias("cancelled_at"),
        "level", "location", "registration", tenure.cast("int").alias("tenure_days"))


def first_alert_per_identity(alerts: DataFrame) -> DataFrame:
    """One row per cancellation identity; copies with other values keep the smallest."""
    keys = ["user_id", "session_id", "item_in_session", "cancelled_at"]
    rest = [c for c in alerts.columns if c not in keys]
    pick = F.min(F.struct(*[F.col(c) for c in rest]))
    return alerts.groupBy(*keys).agg(pick.alias("r")).select(*keys, *[F.col(f"r.{c}") for c in rest])


def alerts_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, "alerts")).drop("batch_id")



# ------------------------------------------------------------------- risks


def user_risks(model: PipelineModel, history: DataFrame, delivered: DataFrame, users: DataFrame,
               band: tuple[float, float] = (0.5, 1.0)) -> DataFrame:
    """The churn risk of some users with their delivered events, and what it was without them.

    ``entered_band`` marks those whose risk is in the band now and was below it or
    unknown before. Users without a delivered event or without any play have no row.
    """
    def scored(events: DataFrame, name: str) -> DataFrame:
        matrix = user_feature_matrix(events_of(events.select(*CLEAN_COLUMNS), users)).join(users, "user_id", "left_semi")
        return score_users(model, model_frame(matrix)).select("user_id", F.col("churn_probability").alias(name))

    last = delivered.groupBy(F.col(USER).alias("user_id")).agg(F.max("ts").alias("last_event_ts"))
    now, before = F.col("churn_probability"), F.col("previous_probability")
    every = history.select(*CLEAN_COLUMNS).unionByName(delivered.select(*CLEAN_COLUMNS))
    return scored(every, "churn_probability").join(scored(history, "previous_probability"), "user_id", "left").join(last, "user_id") \
        .select("user_id", now, before, (now.between(*band) & (before.isNull() | (before < band[0]))).alias("entered_band"), "last_event_ts")


def start_rescoring(spark: SparkSession, source: str, folder: str, history: DataFrame, model: PipelineModel,
                    max_files_per_trigger=None) -> StreamingQuery:
    """Keep ``folder``/risks current: each micro-batch rescores the users it holds events of.

    Their features are computed from the whole history and everything delivered so
    far, so a replayed batch gives the same rows, and the order of batches does not
    matter in the end.
    """
    ledger = DeliveryLedger(spark, folder)

    def sink(batch: DataFrame, _: int) -> None:
        ledger.apply(batch, lambda fresh: {"delivered": clean_rows(fresh)})
        users = clean_rows(batch).select(F.col(USER).alias("user_id")).distinct()
        replace_users(spark, join_path(folder, "risks"), users, user_risks(model, history, ledger.table("delivered"), users))

    return _run(line_stream(spark, source, max_files_per_trigger), sink, join_path(folder, "checkpoint"))


# ---------------------------------------------------------------- silences


def activity_days(events: DataFrame) -> DataFrame:
    """Rows (user_id, day, first_ts, last_ts, cancel_ts): all that silences of a day or longer depend on."""
    return events.groupBy(F.col(USER).alias("user_id"), F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min(F.when(is_cancel(), F.col("ts"))).alias("cancel_ts"))


def last_activity(events: DataFrame) -> DataFrame:
    """The same for history of which only each user's last moment and first cancellation count."""
    return events.groupBy(F.col(USER).alias("user_id")).agg(
        F.max("ts").alias("last_ts"), F.min(F.when(is_cancel(), F.col("ts"))).alias("cancel_ts")) \
        .select("user_id", F.to_date("last_ts").alias("day"), F.col("last_ts").alias("first_ts"), "last_ts", "cancel_ts")


def merged_days(days: DataFrame) -> DataFrame:
    return days.groupBy("user_id", "day").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                                              F.min("cancel_ts").alias("cancel_ts"))


def silences(days: DataFrame, now: datetime, idle_days: int) -> DataFrame:
    """One row per user: ``silences`` (silent_since, returned_at), the last event, and whether silence would be news.

    A silence runs from one event to the next, at least ``idle_days`` later, or is
    still open if that long has passed by ``now``. None begins once a user has cancelled.
    """
    user = Window.partitionBy("user_id")
    after = F.lead("first_ts").over(user.orderBy("day"))
    gap = F.unix_seconds(F.coalesce("returned_at", F.lit(now))) - F.unix_seconds("last_ts")
    here = F.col("cancel_ts").isNull() | (F.col("last_ts") < F.col("cancel_ts"))
    silent = F.when((gap >= idle_days * 86400) & here, F.struct(F.col("last_ts").alias("silent_since"), "returned_at"))
    return days.withColumns({"returned_at": after, "cancel_ts": F.min("cancel_ts").over(user)}).groupBy("user_id").agg(
        F.max("last_ts").alias("last_ts"), F.array_sort(F.collect_list(silent)).alias("silences"),
        F.bool_and(F.col("returned_at").isNotNull() | (here & (gap < idle_days * 86400))).alias("awaited"))


def start_silence_alerts(spark: SparkSession, source: str, folder: str, history: DataFrame, idle_days: int = 7,
                         max_files_per_trigger=None) -> StreamingQuery:
    """Keep ``folder``/alerts current: who fell silent, since when, and when they returned.

    A micro-batch updates the days of its users, and then the alerts of these users
    and of those whose last event has meanwhile become old enough. A late event so
    moves or withdraws an alert. Merging a batch again changes nothing.
    """
    days, alerts = join_path(folder, "days"), join_path(folder, "alerts")
    if not has_seed(spark, days):
        seed_keyed(spark, last_activity(history), days)

    def refresh(users: DataFrame | None) -> None:
        known = read_keyed(spark, days)
        if users is None or not has_seed(spark, alerts):
            now = known.agg(F.max("last_ts")).first()[0]
            replace_users(spark, alerts, known.select("user_id").distinct(), silences(known, now, idle_days))
            return
        stored = read_keyed(spark, alerts).select("user_id", "last_ts", "awaited")
        now = max(filter(None, (stored.agg(F.max("last_ts")).first()[0], users.agg(F.max("last_ts")).first()[0])))
        due = stored.where("awaited").where(F.unix_seconds(F.lit(now)) - F.unix_seconds("last_ts") >= idle_days * 86400)
        touched = users.select("user_id").unionByName(due.select("user_id")).distinct()
        replace_users(spark, alerts, touched, silences(known.join(touched, "user_id", "left_semi"), now, idle_days))

    def sink(batch: DataFrame, _: int) -> None:
        fresh = activity_days(clean_rows(batch))
        if not fresh.isEmpty():
            upsert_states(spark, days, fresh, merged_days)
            refresh(fresh)

    if has_seed(spark, days) and not has_seed(spark, alerts):
        refresh(None)
    return _run(line_stream(spark, source, max_files_per_trigger), sink, join_path(folder, "checkpoint"))


def silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (user_id, silent_since, returned_at) of the alerts that stand."""
    return read_keyed(spark, join_path(folder, "alerts")).select("user_id", F.explode("silences").alias("x")).select("user_id", "x.*")
