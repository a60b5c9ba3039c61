"""Storing tables as Parquet: versioned full-refresh loads, the star, CSV
exports and a partitioned line archive.

A full refresh writes a new version folder and only then marks it
committed; readers take the newest committed version. A failed check or a
job that stops midway therefore never replaces the last good load. Files
are handled through the Hadoop file system API, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import STAR_SCHEMAS
from .star import Star

COMMIT_MARKER = "_COMMITTED"
VERSION_PREFIX = "v-"
FOLDERS, SOURCE = "folders", "source"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as large tables are, and not one file."""
    fs, hadoop_path, _ = _fs(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def new_version_path(root: str) -> str:
    """A fresh version folder name below ``root``, ordered by creation time."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, version_path: str) -> None:
    """Mark a fully written version as committed (the last step of a load)."""
    fs, path, jvm = _fs(spark, version_path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, COMMIT_MARKER), True).close()


def discard_version(spark: SparkSession, version_path: str) -> None:
    """Delete an uncommitted version folder that this run created."""
    fs, path, _ = _fs(spark, version_path)
    if fs.exists(path):
        fs.delete(path, True)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """All committed version folders below ``root``, oldest first; a later load leaves them readable."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    return [f"{root.rstrip('/')}/{name}" for name in names if name.startswith(VERSION_PREFIX)
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}", COMMIT_MARKER))]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder below ``root``, or None."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()),
                   reverse=True)
    for name in names:
        if name.startswith(VERSION_PREFIX):
            candidate = jvm.org.apache.hadoop.fs.Path(path, name)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(candidate, COMMIT_MARKER)):
                return f"{root.rstrip('/')}/{name}"
    return None


def publish_version(spark: SparkSession, version_path: str, folders: dict[str, str], source: str | None = None) -> None:
    """Record where each table of the version lies and what it was built from, then make it the current one."""
    rows = [*folders.items(), *([(SOURCE, source)] if source else [])]
    spark.createDataFrame(rows, "name string, folder string").coalesce(1).write.parquet(f"{version_path}/{FOLDERS}")
    commit_version(spark, version_path)


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Where the tables of the current version lie, and its source; empty if nothing is committed."""
    version = latest_version(spark, root)
    return {} if version is None else version_folders(spark, version)


def version_folders(spark: SparkSession, version: str) -> dict[str, str]:
    """Where the tables of a committed version lie, and its source."""
    fs, path, jvm = _fs(spark, f"{version}/{FOLDERS}")
    if fs.exists(path):
        return dict(spark.read.parquet(f"{version}/{FOLDERS}").collect())
    return {name: f"{version}/{name}" for name in STAR_SCHEMAS}


def read_current(spark: SparkSession, root: str) -> Star:
    """The four tables as the last load or merge committed them."""
    folders = current_folders(spark, root)
    if not folders:
        raise LookupError(f"no load is committed in {root}")
    return Star(**{name: spark.read.schema(schema).parquet(folders[name]) for name, schema in STAR_SCHEMAS.items()})


def fingerprint(lines: DataFrame) -> str:
    """Tells whether a table's rows are the same as before, in whatever order."""
    found = lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]} rows, {found[1]}"


def write_star(star: Star, path: str, partition_orders_by_year: bool = False) -> None:
    """Write the four tables below ``path``, replacing what was there.

    Columns are cast to the fixed schema. Orders can be partitioned by order
    year (a derived folder column that reading drops again).
    """
    for table, df in star.tables().items():
        schema = STAR_SCHEMAS[table]
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = typed
        if table == "orders" and partition_orders_by_year:
            writer = typed.withColumn("order_year", F.year("order_date"))
            writer.write.mode("overwrite").partitionBy("order_year").parquet(f"{path}/{table}")
        else:
            writer.write.mode("overwrite").parquet(f"{path}/{table}")


def read_star(spark: SparkSession, path: str) -> Star:
    """Read the four tables written by :func:`write_star`, with their fixed schemas."""
    tables = {}
    for table, schema in STAR_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(f"{path}/{table}")
        tables[table] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return Star(**tables)


def star_row_counts(star: Star) -> DataFrame:
    """One row per table: table_name, rows."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows")
              for name, df in star.tables().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_csv(df: DataFrame, directory: str, report_name: str,
               single_file: bool = False) -> str:
    """Write a result as UTF-8 CSV with a header to ``<directory>/<report>_results.csv``.

    Nulls become empty fields. ``single_file`` gathers the result into one
    task first, which is only sensible for small report outputs.
    """
    path = f"{directory.rstrip('/')}/{report_name}_results.csv"
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV back, every column as text."""
    return (spark.read.option("header", True).option("encoding", "UTF-8")
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_line_archive(lines: DataFrame, path: str) -> None:
    """Write lines partitioned by order year and month.

    Only the folders of months in ``lines`` are replaced. Months that are no longer
    there keep their folders, but the archive's list of months leaves them out.
    """
    spark = lines.sparkSession
    months = lines.select(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).distinct()
    listed = new_version_path(f"{path.rstrip('/')}/months")
    months.write.parquet(listed)
    (lines.withColumn("order_year", F.year("order_date"))
     .withColumn("order_month", F.month("order_date"))
     # A few tasks for each month, so a month is a few files whatever the number of tasks.
     .repartition("order_year", "order_month", F.pmod(F.xxhash64("row_id"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_year", "order_month").parquet(f"{path.rstrip('/')}/lines"))
    commit_version(spark, listed)


def read_line_archive(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the archive; filters on order_year/order_month prune folders."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    root = path.rstrip("/")
    months = spark.read.parquet(latest_version(spark, f"{root}/months")).collect()
    number = F.col("order_year") * 100 + F.col("order_month")
    return reader.parquet(f"{root}/lines").where(number.isin([m["order_year"] * 100 + m["order_month"] for m in months]))
