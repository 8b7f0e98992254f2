"""Writers: CSV reports, managed and path tables, bucketed and partitioned layouts, staged reloads,
JSON exports and per-load history."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meadowlark.sources.files import TEXT_PRESERVING

# CSV written so that TEXT_PRESERVING readers get every value back: no trimming, NULL as an
# unquoted empty field, an empty string as "".
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Partitions that one statement drops.
DROPPED_TOGETHER = 200


def csv_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with a header, replacing the folder by default."""
    df.write.options(**CSV_WRITE_OPTIONS).mode(mode).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`csv_write` with its known schema (no inference pass)."""
    return spark.read.options(header="true", **TEXT_PRESERVING).schema(schema).csv(path)


def table_overwrite(df: DataFrame, name: str, fmt: str = "parquet", compression: str | None = None) -> None:
    """Replace a managed table's rows (and schema), creating it if needed."""
    writer = df.write.format(fmt).mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.saveAsTable(name)


def table_append(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Append rows to a table, creating it on first use; columns are matched by name."""
    df.write.format(fmt).mode("append").saveAsTable(name)


def path_table_write(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Store a relation as a columnar table at a path."""
    df.write.format(fmt).mode(mode).save(path)


def table_create_or_replace(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet",
                            compression: str = "zstd") -> None:
    """Drop the table if present, then create it from ``df`` (new schema and rows), compressed."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    table_overwrite(df, name, fmt=fmt, compression=compression)


def bucketed_write(df: DataFrame, name: str, buckets: int, keys: Sequence[str], fmt: str = "parquet") -> None:
    """Store a table hash-bucketed (and sorted) on ``keys`` so joins on them need no shuffle.

    No repartition precedes the write: a hot key would otherwise land in a single task.
    """
    (df.write.format(fmt).mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name))


def partitioned_write(df: DataFrame, target: str, columns: Sequence[str], mode: str = "overwrite",
                      fmt: str = "parquet", as_table: bool = True) -> None:
    """Store a table partitioned by ``columns``.

    The ``rebalance`` hint lets adaptive execution size the write tasks: skewed partition values
    are split over several tasks and small ones combined, so neither a hot date nor a long tail
    of tiny files results.
    """
    writer = df.hint("rebalance", *columns).write.format(fmt).mode(mode).partitionBy(*columns)
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Write ``df`` to a partitioned table, replacing just the partitions that its rows belong to."""
    spark = df.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def drop_partitions(spark: SparkSession, table: str, partitions: Sequence[Row]) -> None:
    """Drop the given partitions (rows of dates and numbers, NULL included) of ``table``; absent ones are passed over."""
    def value(v: object) -> str:
        return "NULL" if v is None else f"DATE '{v.isoformat()}'" if isinstance(v, dt.date) else str(v)

    parts = [f"PARTITION ({', '.join(f'{c} = {value(v)}' for c, v in row.asDict().items())})" for row in partitions]
    for i in range(0, len(parts), DROPPED_TOGETHER):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(parts[i:i + DROPPED_TOGETHER])}")


def truncate_reload(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Empty a table and load ``df`` into it, keeping its definition; create it on the first run."""
    if spark.catalog.tableExists(name):
        spark.sql(f"TRUNCATE TABLE {name}")
        columns = spark.table(name).columns
        df.select(*columns).write.mode("append").saveAsTable(name)
    else:
        df.write.mode("overwrite").saveAsTable(name)


def replace_path_table(spark: SparkSession, df: DataFrame, path: str, staging_root: str,
                       fmt: str = "parquet") -> DataFrame:
    """Store ``df`` at ``path`` even when ``df`` reads ``path`` itself; return the stored rows.

    Spark cannot overwrite a location it is reading, so the rows are first written to a fresh
    staging folder of this run and then copied over ``path``.
    """
    staging = f"{staging_root.rstrip('/')}/staging-{uuid.uuid4().hex[:12]}"
    path_table_write(df, staging, fmt=fmt)
    path_table_write(spark.read.format(fmt).load(staging), path, fmt=fmt)
    return spark.read.format(fmt).load(path)


def json_records(df: DataFrame, alias: str = "json") -> DataFrame:
    """Each row as one JSON object; NULL fields are written as ``null``, not dropped."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(alias))


def append_load(df: DataFrame, path: str, load_column: str, fmt: str = "parquet") -> None:
    """Store each load as its own partition ``<load_column>=<n>``; rewriting a load replaces only it."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(load_column).save(path))


def load_history(spark: SparkSession, path: str, load_column: str, fmt: str = "parquet") -> DataFrame:
    """Rows, files and bytes per stored load, from the files' own metadata."""
    files = (
        spark.read.format(fmt).load(path)
        .select(load_column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
        .groupBy(load_column, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))
    )
    return files.groupBy(load_column).agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("bytes").cast("bigint").alias("byte_count"),
    )


def current_load(spark: SparkSession, path: str, load_column: str, fmt: str = "parquet") -> DataFrame:
    """The rows of the newest load; the filter on the partition column prunes every other load."""
    stored = spark.read.format(fmt).load(path)
    newest = stored.select(F.max(load_column)).first()[0]
    return stored.where(F.col(load_column) == F.lit(newest))
