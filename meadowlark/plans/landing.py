"""Landed CSV files with a declared two-column schema (``column1 INT, column2 STRING``).

Line 1 of every file is a header and is skipped whatever it says; empty lines are skipped; fields
split at commas outside double quotes and lose their quotes. ``column1`` is NULL unless the first
field is an optional sign and digits within the 32-bit range; ``column2`` is NULL when missing or
empty; further fields are ignored. No line fails a load.

Jobs here read a landing folder (``typed_csv_load``), append every file once to a table
(``typed_csv_append``), list the folder (``file_manifest``), stream it with archiving
(``landing_stream``), and quarantine data lines that do not fit the schema (``bad_lines``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.functions.text import csv_field, csv_field_count
from meadowlark.functions.numbers import INTEGER_TEXT
from meadowlark.operators.sinks import table_append, table_overwrite
from meadowlark.sources.files import file_manifest, read_csv_typed
from meadowlark.sources.tables import read_input
from meadowlark.streaming.files import archive_ingested, stream_csv_typed, stream_to_table
from meadowlark.workspace import new_workspace

DECLARED_SCHEMA = "column1 INT, column2 STRING"
APPEND_BATCH = "append_batch"


def typed_csv_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed file read with the declared schema, bound by position."""
    return read_csv_typed(spark, landing_dir, DECLARED_SCHEMA).select(
        "column1", F.when(F.col("column2") != "", F.col("column2")).alias("column2")
    )


def typed_csv_append(spark: SparkSession, landing_dir: str, table: str, log_table: str) -> DataFrame:
    """Append the typed rows of every landed file not yet appended; create the table on first use.

    The folder is listed once; only the listed files absent from ``log_table`` are read, so each
    file is appended once however often the job runs, earlier files are never read again, and files
    landing meanwhile wait for the next run. A run's rows form their own partition, named by a hash
    of the files they come from and written by overwriting just that partition: if a run dies before
    recording its files, the rerun picks the same files and rewrites that partition instead of
    appending the rows twice. The log entry is the commit.
    """
    listing = file_manifest_full_paths(spark, landing_dir)
    if spark.catalog.tableExists(log_table):
        listing = listing.join(spark.table(log_table).select("file_path"), ["file_path"], "left_anti")
    # File paths are listing metadata, which the driver holds anyway to plan any file scan.
    pending = sorted(row.file_path for row in listing.collect())
    if pending:
        batch = hashlib.sha1("\n".join(pending).encode("utf-8")).hexdigest()[:16]
        rows = read_csv_typed(spark, pending, DECLARED_SCHEMA, recursive=False).select(
            "column1", F.when(F.col("column2") != "", F.col("column2")).alias("column2"),
            F.lit(batch).alias(APPEND_BATCH))
        if spark.catalog.tableExists(table):
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({APPEND_BATCH} = '{batch}') "
                      "SELECT column1, column2 FROM {rows}", rows=rows)
        else:
            rows.write.partitionBy(APPEND_BATCH).saveAsTable(table)
        recorded = spark.createDataFrame([(p,) for p in pending], "file_path STRING")
        table_append(recorded.select("file_path", F.lit(batch).alias(APPEND_BATCH),
                                     F.current_timestamp().alias("appended_at")), log_table)
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], DECLARED_SCHEMA)
    return spark.table(table).select("column1", "column2")


def file_manifest_full_paths(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fully qualified paths of the landed files, as Spark's readers report them."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir).select(
        F.col("path").alias("file_path")
    )


def landing_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder as a table of relative paths, file names and sizes."""
    return file_manifest(spark, landing_dir)


def landing_stream(spark: SparkSession, landing_dir: str, archive_dir: str, table: str, checkpoint: str) -> DataFrame:
    """Ingest each new landed file once with the declared schema and append its rows to ``table``; then move the
    ingested files to ``archive_dir``, each to its own relative path. Return the table."""
    stream = stream_csv_typed(spark, landing_dir, DECLARED_SCHEMA)
    typed = stream.select("column1", F.when(F.col("column2") != "", F.col("column2")).alias("column2"))
    stream_to_table(typed, table, checkpoint)
    archive_ingested(spark, landing_dir, archive_dir, checkpoint)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1, not empty) with a field count other than two (``field_count``) or
    else a first field that is not a 32-bit integer (``bad_integer``)."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line_text") != ""))
    first = csv_field("line_text", 1)
    reason = (
        F.when(csv_field_count("line_text") != 2, "field_count")
        .when(~first.rlike(INTEGER_TEXT) | first.try_cast("int").isNull(), "bad_integer")
    )
    return data.select("file_name", "line_no", "line_text", reason.alias("reason")).where(F.col("reason").isNotNull())


def landed_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected landed lines to a quarantine table and return them."""
    table = new_workspace(spark, "landed_bad_lines").table("landed_quarantine")
    table_overwrite(bad_lines(read_input(spark, tables_dir, "landed_lines")), table)
    return spark.table(table)


_FIELDS = r"""
  SELECT *,
    length(regexp_replace(regexp_replace(line_text, '"[^"]*"', '', 'g'), '[^,]', '', 'g')) + 1 AS n_fields,
    regexp_replace(regexp_extract(line_text, '^("[^"]*"|[^,"]*)', 1), '^"(.*)"$', '\1') AS f1,
    regexp_replace(regexp_extract(line_text, '^(?:"[^"]*"|[^,"]*),("[^"]*"|[^,"]*)', 1), '^"(.*)"$', '\1') AS f2
  FROM landed_lines WHERE line_no > 1 AND line_text <> ''"""

TYPED_CSV_LOAD_SQL = f"""
SELECT CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS column1,
       CASE WHEN n_fields >= 2 AND f2 <> '' THEN f2 END AS column2
FROM ({_FIELDS})"""

LANDED_BAD_LINES_SQL = f"""
SELECT file_name, line_no, line_text,
       CASE WHEN n_fields <> 2 THEN 'field_count' ELSE 'bad_integer' END AS reason
FROM ({_FIELDS})
WHERE n_fields <> 2 OR NOT regexp_full_match(f1, '[+-]?[0-9]+') OR TRY_CAST(f1 AS INTEGER) IS NULL"""

FILE_MANIFEST_SQL = """
SELECT file_name AS path, regexp_extract(file_name, '[^/]*$', 0) AS name,
       CAST(SUM(strlen(line_text) + 1) AS BIGINT) AS size
FROM landed_lines GROUP BY file_name"""
