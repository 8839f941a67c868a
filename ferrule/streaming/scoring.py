"""Scoring requests as they arrive, one row per request and item, retries answered once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrule.plans.scoring import earliest_requests, request_items, score_items
from ferrule.session import path_exists
from ferrule.streaming.batches import read_batches, write_batch

RETRY_WINDOW = timedelta(minutes=2)
SCORED_SCHEMA = ("request_id bigint, item int, received_at timestamp, client string, prediction int, "
                 "probabilities array<double>, confidence double, model_version string, error string")


ANSWERED_SCHEMA = "request_id bigint, received_at timestamp"


def _score_batch(table: str, layers, version: str, window: timedelta):
    answered = table.rstrip("/") + "_answered"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = earliest_requests(batch).persist()
        before = f"{answered}/batch_id={batch_id - 1}"
        seen = (spark.read.schema(ANSWERED_SCHEMA).parquet(before) if path_exists(spark, before)
                else spark.createDataFrame([], ANSWERED_SCHEMA))
        fresh = first.join(seen, "request_id", "left_anti")
        write_batch(score_items(request_items(fresh), layers, version), table, batch_id)
        recent = seen.unionByName(fresh.select("request_id", "received_at"))
        newest = batch.agg(F.max("received_at")).first()[0]
        if newest is not None:
            recent = recent.where(F.col("received_at") >= F.lit(newest - 2 * window))
        write_batch(recent, answered, batch_id)
        first.unpersist()
    return run


def start_request_scoring(stream: DataFrame, table: str, checkpoint: str, layers, version: str,
                          window: timedelta = RETRY_WINDOW) -> StreamingQuery:
    """Score each micro-batch; a retry is dropped when its request was answered within ``window`` before.

    Each batch also leaves the ids answered in the last two windows, beside ``table``, and the next batch
    reads only those. Requests may arrive out of order by up to one window.
    """
    return (stream.writeStream.foreachBatch(_score_batch(table, layers, version, window))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_scored(spark, table: str) -> DataFrame:
    return read_batches(spark, table, SCORED_SCHEMA).drop("batch_id")
