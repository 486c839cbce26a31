"""Request-rate report over the HTTP request log, as a Structured Streaming job.

Requests are counted per client per clock-aligned 15-minute window; a
client is flagged when it passes 300 requests under /api or 30 under
/api/payments in one window (payment calls count toward both).

The stream keeps no state. Each micro-batch stores what the report needs of its API
requests in a folder named by its batch id, and reading the report counts every request
once. So no row is ever too late, copies in different batches do no harm, and a
batch costs the same however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.functions.schemas import SCHEMAS

API_LIMIT = 300
PAYMENT_LIMIT = 30
WINDOW = "15 minutes"


def api_calls(requests: DataFrame, window: str = WINDOW) -> DataFrame:
    """The API requests with their window and whether they are payment calls."""
    return requests.where(F.col("path").startswith("/api")).select(
        "request_id", "client_ip", F.window("ts", window)["start"].alias("window_start"),
        F.col("path").startswith("/api/payments").alias("is_payment"),
    )


def windowed_counts(calls: DataFrame) -> DataFrame:
    """Counts per (client_ip, window_start) of API calls and of payment calls; copies of a request count once."""
    return calls.dropDuplicates(["request_id"]).groupBy("client_ip", "window_start").agg(
        F.count(F.lit(1)).alias("api_requests"), F.count_if("is_payment").alias("payment_requests")
    )


def flag_limits(counts: DataFrame, api_limit: int = API_LIMIT, payment_limit: int = PAYMENT_LIMIT) -> DataFrame:
    return counts.select(
        "client_ip", "window_start",
        F.col("api_requests").cast("long").alias("api_requests"),
        F.col("payment_requests").cast("long").alias("payment_requests"),
        (F.col("api_requests") > api_limit).alias("over_api"),
        (F.col("payment_requests") > payment_limit).alias("over_payments"),
    )


def rate_limit_report(requests: DataFrame) -> DataFrame:
    """Batch form: the final report over a whole request log."""
    return flag_limits(windowed_counts(api_calls(requests)))


def start_rate_limit_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    file_pattern: str = "*.parquet",
    available_now: bool = True,
    files_per_batch: int | None = 1,
):
    """Start the stream; each micro-batch writes its API calls to ``out_dir/batch=<id>``.

    Log files may land in any order. ``files_per_batch=None`` takes every available file in one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS["api_requests"]).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a retried batch harmless.
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = api_calls(reader.parquet(source_dir)).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rate_limit_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report over everything that the stream has stored so far."""
    return flag_limits(windowed_counts(spark.read.parquet(out_dir)))


RATE_LIMIT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE starts_with(path, '/api')),
w AS (
  SELECT client_ip, time_bucket(INTERVAL '15 minutes', ts AT TIME ZONE 'UTC') AS window_start,
         COUNT(*)::BIGINT AS api_requests,
         COUNT(*) FILTER (WHERE starts_with(path, '/api/payments'))::BIGINT AS payment_requests
  FROM r GROUP BY 1, 2
)
SELECT client_ip, window_start, api_requests, payment_requests,
       api_requests > 300 AS over_api, payment_requests > 30 AS over_payments
FROM w
"""
