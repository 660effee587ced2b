"""Live sensor summaries with Structured Streaming.

Scans arrive in upload order with event time ``ts``. A watermark of the allowed lateness
bounds the state: repeated uploads of a scan are dropped while the scan is within the
watermark, and a window is emitted once (append mode) when the watermark passes its end.
Scans arriving later than that are dropped, so these tables are live views; the batch
summaries over stored scans remain the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldledger.operators.sensors import (
    air_temp,
    cap_humidity,
    daily_aggregates,
    hourly_aggregates,
    humidity,
    rain_mm,
)
from fieldledger.schemas import SENSOR_SCHEMA

# Only scans and windows within the allowed lateness are kept as state, so a few partitions hold it.
STATE_PARTITIONS = 12
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Hourly records are stamped by the end of the hour, and a scan exactly on the hour closes
# it: event time is moved back one microsecond before bucketing.
def _one_microsecond():
    return F.expr("INTERVAL 1 MICROSECOND")


def sensor_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
                  bytes_per_batch: int | None = None) -> DataFrame:
    """Streaming scans from Parquet files landing in ``source_dir``.

    A micro-batch takes ``files_per_batch`` files or, if ``bytes_per_batch`` is given, as many as fit into
    that size (one at least). Saving its progress takes about a second however few scans it has.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else \
        ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(SENSOR_SCHEMA).option(*limit).parquet(source_dir)


def _calibrated(scans: DataFrame, event_col: str, lateness: str, window: str) -> DataFrame:
    """Calibrated scans without repeats. Lateness counts from the end of a window, so the watermark,
    which compares the scans' own times, allows for the window's length as well."""
    deduped = (scans.withWatermark(event_col, f"{lateness} {window}")
               .dropDuplicates(["station", event_col]))
    return deduped.select(
        "station", "ts", event_col,
        rain_mm("rain_pulses").alias("rain_mm"), air_temp("air_mv").alias("temp_air"),
        cap_humidity(humidity("rh_mv")).alias("rel_humid"))


def hourly_records(scans: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Per station and hour_end: total rain, air and humidity of the latest scan, scans."""
    with_t = scans.withColumn("_t", F.col("ts") - _one_microsecond())
    cal = _calibrated(with_t, "_t", lateness, "1 hour")
    return (cal.groupBy("station", F.window("_t", "1 hour").alias("_w"))
            .agg(*hourly_aggregates())
            .select("station", F.col("_w.end").alias("hour_end"), "precip_mm",
                    F.col("_last.temp_air").alias("temp_air"), F.col("_last.rel_humid").alias("rel_humid"),
                    "n_scans"))


def daily_records(scans: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Per station and UTC day: air and humidity mean, max and min, rain total, scans."""
    cal = _calibrated(scans, "ts", lateness, "1 day")
    return (cal.groupBy("station", F.window("ts", "1 day").alias("_w"))
            .agg(*daily_aggregates())
            .select("station", F.to_date(F.col("_w.start")).alias("day"), "temp_air_avg", "temp_air_max",
                    "temp_air_min", "rh_avg", "rh_max", "rh_min", "total_rain", "n_scans"))


def start_summary(summary: DataFrame, output_dir: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Write a windowed summary to Parquet in append mode, progress and open windows kept in
    ``checkpoint`` so that a restart neither loses nor double counts a window.

    Every micro-batch writes files for each of the ``state_partitions``, however little they hold. A query that
    has begun keeps the number in its checkpoint.
    """
    writer = (summary.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    # A query takes the session's settings as they are when it starts.
    conf = summary.sparkSession.conf
    before = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, state_partitions)
    try:
        return writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, before)
