"""Structured Streaming jobs over the engagement log.

The log arrives as Parquet files in a landing folder (or matches a glob); each
job reads it as a stream, keeps its state and progress in a checkpoint folder,
and writes to a sink that tolerates the replay of an epoch after a failure:

* running counts are written per epoch (``outputMode("update")``) into a folder
  per epoch id (a replayed epoch writes the same values again); the current
  value of a key is its row from the greatest epoch;
* event rows go to the file sink, whose commit log makes every file land
  exactly once across stops and restarts.

A stopped job restarted with the same checkpoint continues from its last
committed epoch, so no row is counted twice or missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from inkpulse.functions.columns import kind_counts
from inkpulse.operators.views import scores_from_counts
from inkpulse.schemas import EVENTS
from inkpulse.sources import storage

EVENTS_WITH_DATE = T.StructType(EVENTS.fields + [T.StructField("event_date", T.DateType())])


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The engagement log under source (a folder or glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str


def _start(writer, run: StreamRun, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", run.checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _epoch_writer(output: str):
    """foreachBatch sink: the epoch's updated rows into a folder of their own.

    An epoch replayed after a failure appends the same values again to its
    folder; readers keep one value per key, so the copy changes nothing.
    """

    def write(updates: DataFrame, epoch_id: int) -> None:
        (
            updates.withColumn("epoch", F.lit(epoch_id).cast("long"))
            .write.mode("append")
            .parquet(f"{output}/epoch={epoch_id}")
        )

    return write


def latest_per_key(spark: SparkSession, output: str, schema: T.StructType,
                   key_columns: list[str]) -> DataFrame:
    """Current value of every key: its row from the greatest epoch."""
    if not storage.list_names(spark, output):
        return spark.createDataFrame([], schema)
    updates = spark.read.schema(
        T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    ).parquet(output)
    values = [f.name for f in schema.fields if f.name not in key_columns]
    return (
        updates.groupBy(*key_columns)
        .agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
        .select(*key_columns, *[F.col(f"v.{c}").alias(c) for c in values])
    )


POST_COUNTS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
    ]
)


def start_post_counts(events: DataFrame, run: StreamRun, once: bool = True) -> StreamingQuery:
    """Keep views, likes and shares per post as the log streams in.

    The streaming aggregate keeps one state row per post; each epoch writes
    only the posts it changed.
    """
    counts = events.groupBy("post_id").agg(*kind_counts())
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _epoch_writer(run.output)
    )
    return _start(writer, run, once)


def current_post_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    return latest_per_key(spark, run.output, POST_COUNTS, ["post_id"])


def current_post_scores(spark: SparkSession, run: StreamRun, articles: DataFrame,
                        as_of: datetime | str | None = None) -> DataFrame:
    """post_scores over the streamed counts and the articles as a fixed table."""
    return scores_from_counts(articles, current_post_counts(spark, run), as_of)


HOURLY = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
    ]
)


# An event time after all others: it closes every open window, and its own never closes.
END_OF_STREAM = datetime(9000, 1, 1, tzinfo=timezone.utc)


def _end_folder(run: StreamRun) -> str:
    return f"{run.checkpoint}-end"


def start_hourly_engagement(events: DataFrame, run: StreamRun, lateness: str = "1 hour",
                            once: bool = True) -> StreamingQuery:
    """Hourly counts per post by event time, accepting rows up to lateness late.

    The watermark bounds the state: an hour's window closes once the greatest
    event time seen passes its end by more than lateness. It is then written,
    once, and later rows for it are ignored. `end_hourly_engagement` closes the
    windows that are still open when nothing more will come.
    """
    spark = events.sparkSession
    storage.mkdirs(spark, _end_folder(run))
    hourly = (
        events.filter(F.col("post_id").isNotNull())
        .unionByName(event_stream(spark, _end_folder(run)))
        .withWatermark("created_at", lateness)
        .groupBy("post_id", F.window("created_at", "1 hour"))
        .agg(*kind_counts())
        .select("post_id", F.col("window.start").alias("window_start"), "views", "likes", "shares")
    )
    return _start(hourly.writeStream.outputMode("append").format("parquet").option("path", run.output), run, once)


def end_hourly_engagement(events: DataFrame, run: StreamRun, lateness: str = "1 hour") -> None:
    """Close all windows of a stream that has ended; rows that still come later are too late."""
    spark = events.sparkSession
    last = spark.createDataFrame([("", END_OF_STREAM)], "post_id STRING, created_at TIMESTAMP")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in EVENTS.fields if f.name not in last.columns]
    last.select("*", *missing).select(*EVENTS.fieldNames()).write.mode("append").parquet(_end_folder(run))
    run_to_end(start_hourly_engagement(events, run, lateness))


def current_hourly_engagement(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All closed windows, each once."""
    return read_sink(spark, run, HOURLY)


def start_event_dedup(events: DataFrame, run: StreamRun, once: bool = True) -> StreamingQuery:
    """Emit the first copy of every event_id, dropping retried copies.

    Every id is remembered, however old: an upload or backfill may arrive days
    late and in any order, and none of its events may be lost. The ids live in
    the state store, split over the shuffle partitions.
    """
    unique = events.dropDuplicates(["event_id"])
    writer = unique.writeStream.format("parquet").option("path", run.output)
    return _start(writer, run, once)


def read_sink(spark: SparkSession, run: StreamRun, schema: T.StructType = EVENTS) -> DataFrame:
    """Rows committed by a file sink (its commit log hides uncommitted files)."""
    if not storage.exists(spark, f"{run.output}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(run.output)


def start_events_to_lake(events: DataFrame, run: StreamRun, once: bool = True) -> StreamingQuery:
    """Land every row of the stream in a folder partitioned by UTC event date."""
    dated = events.withColumn("event_date", F.to_date("created_at"))
    writer = (
        dated.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", run.output)
    )
    return _start(writer, run, once)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to consume its input, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
