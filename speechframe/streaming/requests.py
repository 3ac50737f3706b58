"""Streaming over scoring requests: predictions with retry suppression, and activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechframe.operators import mlp, scoring
from speechframe.operators.mlp import MLPModel
from speechframe.streaming.common import run_available, write_batch

WINDOW = "5 minutes"


def predict_batch(spark: SparkSession, batch: DataFrame, batch_id: int, model: MLPModel, sink: str) -> None:
    """Score one micro-batch of new requests; invalid ones go to quarantine."""
    parsed = scoring.parse_requests(batch, model.width).persist()
    vectors = scoring.request_vectors(parsed)
    scored = mlp.predict(model, vectors.select("request_id", "position", "features"), check=False)
    write_batch(scored.select("request_id", "position", F.col("pred").alias("emotion")), f"{sink}/predictions", batch_id)
    write_batch(scoring.quarantine(parsed), f"{sink}/quarantine", batch_id)
    parsed.unpersist()


def stream_predict(spark: SparkSession, requests: DataFrame, model: MLPModel, sink: str, checkpoint: str):
    """Run the request-scoring stream until the available input is processed.

    Answered ids are kept in the stream's state, so a retry that arrives later is dropped without
    reading what was answered before. If copies of a request arrive together, any of them is used.
    """
    writer = requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(
        lambda df, batch_id: predict_batch(spark, df, batch_id, model, sink)
    )
    return run_available(writer, checkpoint)


def activity_batch(spark: SparkSession, batch: DataFrame, batch_id: int, sink: str) -> None:
    """Aggregate one micro-batch per (window, deployment, request id), store the partials,
    and rebuild the window rows of the days the batch touched."""
    partial = batch.groupBy(
        F.window(F.col("received_at").cast("timestamp_ntz"), WINDOW).start.alias("window_start"),
        "deployment",
        "request_id",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.length("body")).alias("chars"),
    ).withColumn("day", F.to_date("window_start"))
    partial = partial.persist()
    write_batch(partial, f"{sink}/partials", batch_id)
    days = [r.day for r in partial.select("day").distinct().collect()]
    if days:
        partials = spark.read.parquet(f"{sink}/partials").where(
            F.col("day").isin(days) & (F.col("batch_id") <= batch_id)
        )
        windows = window_rows(partials).withColumn("day", F.to_date("window_start"))
        (
            windows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{sink}/windows")
        )
    partial.unpersist()


def window_rows(partials: DataFrame) -> DataFrame:
    """Window rows from the stored partial aggregates."""
    per_request = partials.groupBy("window_start", "deployment", "request_id").agg(
        F.sum("n").alias("n"), F.sum("chars").alias("chars")
    )
    return per_request.groupBy("window_start", "deployment").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_requests"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("body_chars"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
        "deployment",
        "requests",
        "distinct_requests",
        "body_chars",
    )


def request_activity_stream(spark: SparkSession, requests: DataFrame, sink: str, checkpoint: str):
    writer = requests.writeStream.foreachBatch(lambda df, batch_id: activity_batch(spark, df, batch_id, sink))
    return run_available(writer, checkpoint)
