"""Streaming ingest and continuously updated revenue.

Sources are folders of Parquet files read with a fixed schema (no
inference); new files are picked up as they appear. Every query keeps its
progress in a checkpoint folder on shared storage, so a stopped or failed
run resumes where it left off:

* the line store uses the file sink, which commits each micro-batch in its
  own log, together with a ``row_id`` de-duplication kept in the state store;
* revenue tables are recomputed incrementally from streaming aggregation
  state and published per micro-batch into a version folder named after the
  batch id, so a replayed batch rewrites the same folder instead of adding
  to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.star import first_line_attributes
from ..operators.storage import commit_version, is_folder, latest_version
from ..schema import ORDER_LINES
from ..sources.tables import table_path


def read_stream(spark: SparkSession, directory: str, schema: StructType = ORDER_LINES,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``directory`` (optionally those matching ``glob``)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(directory)


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, whether that is one file or a folder of them."""
    path = table_path(folder, name)
    if is_folder(spark, path):
        return read_stream(spark, path, schema)
    return read_stream(spark, folder, schema, glob=f"{name}.parquet")


def _publisher(table_root: str):
    """foreachBatch writer: each batch's full result into its own version folder."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_root.rstrip('/')}/v-{batch_id:020d}"
        batch.write.mode("overwrite").parquet(path)
        commit_version(batch.sparkSession, path)

    return publish


def read_published(spark: SparkSession, table_root: str, schema: StructType) -> DataFrame:
    """The newest published result table, or an empty one."""
    latest = latest_version(spark, table_root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_lines(lines: DataFrame, store_path: str, checkpoint: str) -> None:
    """Append each arriving line to the store exactly once per row_id.

    Copies (same row_id) are dropped by streaming de-duplication; the file
    sink and the checkpoint make every batch land once across restarts.
    """
    query = (lines.dropDuplicates(["row_id"]).writeStream
             .format("parquet").option("path", store_path)
             .option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    run_to_end(query)


MONTHLY_REVENUE = StructType.fromJson({"type": "struct", "fields": [
    {"name": "month", "type": "string", "nullable": True, "metadata": {}},
    {"name": "lines", "type": "long", "nullable": True, "metadata": {}},
    {"name": "revenue", "type": "decimal(38,4)", "nullable": True, "metadata": {}},
]})


def monthly_revenue_stream(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: lines and revenue per order month, copies counted once."""
    distinct = lines.dropDuplicates(["row_id"])
    return distinct.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").cast("decimal(38,4)").alias("revenue"))


DAILY_REGION_REVENUE = StructType.fromJson({"type": "struct", "fields": [
    {"name": "order_date", "type": "date", "nullable": True, "metadata": {}},
    {"name": "region", "type": "string", "nullable": True, "metadata": {}},
    {"name": "on_time_revenue", "type": "decimal(38,4)", "nullable": True, "metadata": {}},
    {"name": "late_revenue", "type": "decimal(38,4)", "nullable": True, "metadata": {}},
    {"name": "late_lines", "type": "long", "nullable": True, "metadata": {}},
]})


def daily_region_revenue_stream(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Streaming aggregate: per (order date, line region), on-time and late revenue.

    A line is late when it was extracted more than ``late_after_days`` days
    after the start of its order date. No watermark drops late lines: they
    are counted apart instead.
    """
    distinct = lines.dropDuplicates(["row_id"])
    deadline = F.timestamp_add("DAY", F.lit(late_after_days),
                               F.col("order_date").cast("timestamp_ntz"))
    late = F.col("extracted_at") > deadline
    zero = F.lit(0).cast("decimal(38,4)")
    return distinct.groupBy("order_date", "region").agg(
        F.coalesce(F.sum(F.when(~late | late.isNull(), F.col("sales"))), zero)
        .cast("decimal(38,4)").alias("on_time_revenue"),
        F.coalesce(F.sum(F.when(late, F.col("sales"))), zero)
        .cast("decimal(38,4)").alias("late_revenue"),
        F.count_if(late).alias("late_lines"))


def publish_stream(aggregate: DataFrame, table_root: str, checkpoint: str) -> None:
    """Run a streaming aggregate to the end of its input, publishing every batch."""
    query = (aggregate.writeStream.outputMode("complete")
             .foreachBatch(_publisher(table_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)


RETURN_FLAGS = StructType.fromJson({"type": "struct", "fields": [
    {"name": "order_id", "type": "string", "nullable": True, "metadata": {}},
    {"name": "notices", "type": "long", "nullable": True, "metadata": {}},
    {"name": "region", "type": "string", "nullable": True, "metadata": {}},
]})


def collect_notices(notices: DataFrame, output_root: str, checkpoint: str) -> None:
    """Store streamed return notices ('Yes' only).

    Each micro-batch writes into a folder named after the batch id, so a replayed
    batch replaces its own output and nothing is counted twice. Notices are matched
    to orders when they are read, so orders that arrive later count too.
    """
    root = output_root.rstrip("/")
    # So that there is a table before the first notice.
    notices.sparkSession.createDataFrame([], "order_id string").write.mode("overwrite").parquet(f"{root}/notices/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("returned") == "Yes").select("order_id").write.mode("overwrite").parquet(
            f"{root}/notices/batch={batch_id}")

    query = (notices.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)


def return_flags(spark: SparkSession, output_root: str, order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match the stored notices to the orders known now.

    Returns (flags, unmatched): notices per known order with the region of its first
    line, and notices per order_id that names no known order.
    """
    notices = spark.read.schema("order_id string").parquet(f"{output_root.rstrip('/')}/notices").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("notices"))
    headers = first_line_attributes(order_lines, "order_id", ["region"])
    return (notices.join(headers, "order_id").select("order_id", "notices", "region"),
            notices.join(headers, "order_id", "left_anti"))
