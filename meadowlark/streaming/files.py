"""File streams: ingest each new file of a landing folder once into a checkpointed table.

The file source's checkpoint records every file it has committed, so a restart neither skips nor
repeats a file, and a file that lands later adds only its own rows. Runs use
``trigger(availableNow=True)``: everything present is processed, then the query stops, which fits
scheduled jobs; a long-running deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meadowlark.sources.files import TEXT_PRESERVING, file_manifest, folders_listed_together, relative_path, typed_lines

LOG = logging.getLogger(__name__)


def stream_csv_files(spark: SparkSession, folder: str, schema: StructType | str,
                     max_files_per_trigger: int | None = None, check_header: bool = False) -> DataFrame:
    """Stream CSV files with a header under ``folder`` (sub-folders included).

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is taken in steps.
    Columns are bound by position; with ``check_header`` a file whose header names them otherwise stops the stream,
    so no value is stored under a wrong name.
    """
    reader = spark.readStream.schema(schema).options(
        header="true", recursiveFileLookup="true", enforceSchema=str(not check_header).lower(), **TEXT_PRESERVING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def stream_csv_typed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream CSV files under ``folder`` bound to a declared schema, by the rules of :func:`typed_lines`."""
    return typed_lines(spark.readStream.option("recursiveFileLookup", "true").text(folder), schema)


def header_schema(spark: SparkSession, folder: str) -> StructType | None:
    """All-text schema named by the header of the landed CSV files (no type inference); None while
    the folder holds no file."""
    try:
        return spark.read.options(header="true", recursiveFileLookup="true", **TEXT_PRESERVING).csv(folder).schema
    except AnalysisException:
        return None


def inferred_json_schema(spark: SparkSession, folder: str, schema_dir: str, declared: StructType) -> StructType:
    """Schema of the landed JSON files, inferred once and kept as JSON text in ``schema_dir`` so
    that restarts keep the same (nested) types. Fields of ``declared`` have their declared types, whatever
    the first files hold; inference over every record present only adds further fields."""
    try:
        stored = spark.read.text(schema_dir).first()
    except AnalysisException:
        stored = None
    if stored is not None:
        return StructType.fromJson(json.loads(stored[0]))
    try:
        with folders_listed_together(spark):
            schema = spark.read.options(recursiveFileLookup="true", mode="PERMISSIVE").json(folder).schema
    except AnalysisException:
        schema = StructType([])
    if not schema.fields:
        # Nothing has landed yet: report the empty schema and infer again on the next run.
        return schema
    schema = StructType([*declared.fields, *[f for f in schema.fields if f.name not in declared.fieldNames()]])
    spark.createDataFrame([(schema.json(),)], "value STRING").coalesce(1).write.mode("errorifexists").text(schema_dir)
    return schema


def stream_json_files(spark: SparkSession, folder: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream JSON-lines files under ``folder`` with a fixed schema; ``max_files_per_trigger``
    bounds each micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with folders_listed_together(spark):
        return reader.json(folder)


def stream_to_table(stream: DataFrame, table: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream to a table with a checkpoint; with ``available_now`` wait until done."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.toTable(table)
    if available_now:
        query.awaitTermination()
    return query


def stream_in_batches(stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Give every micro-batch present, with its number, to ``store``, and wait until done. After a failure the last
    batch may come again with the same number and rows."""
    with folders_listed_together(stream.sparkSession):
        query = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    return query


def _last_batch(spark: SparkSession, log: str) -> int | None:
    try:
        return max((int(r.name) for r in file_manifest(spark, log).collect() if r.name.isdigit()), default=None)
    except AnalysisException:
        return None


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Number of the newest micro-batch that the stream of ``checkpoint`` has finished; None before the first."""
    return _last_batch(spark, f"{checkpoint}/commits")


def unfinished_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Whether the stream of ``checkpoint`` stopped within a micro-batch, which its next run will repeat."""
    return _last_batch(spark, f"{checkpoint}/offsets") != _last_batch(spark, f"{checkpoint}/commits")


def archive_ingested(spark: SparkSession, folder: str, archive_dir: str, checkpoint: str) -> int:
    """Move every file of ``folder`` that the stream of ``checkpoint`` has committed to the same relative path
    under ``archive_dir``; return how many were moved.

    The stream's own log says which files it took and in which batch. Files of a batch that isn't committed stay,
    as do files that have landed since; a run that stops midway leaves the rest to the next one. A move is one
    rename in the file system. No file is replaced: one whose name is taken in the archive stays where it is.
    """
    committed = last_committed_batch(spark, checkpoint)
    if committed is None:
        return 0
    entry = F.from_json("value", "path STRING, batchId LONG")
    taken = spark.read.option("recursiveFileLookup", "true").text(f"{checkpoint}/sources/0").select(entry.alias("e")) \
        .where(F.col("e.batchId") <= committed)
    name = F.url_decode(F.replace(F.col("e.path"), F.lit("+"), F.lit("%2B")))
    here = file_manifest(spark, folder).select("path")
    names = here.join(taken.select(relative_path(name, folder).alias("path")), "path", "left_semi").toLocalIterator()
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path_of = jvm.org.apache.hadoop.fs.Path
    files, moved = path_of(folder).getFileSystem(settings), 0
    for (path,) in names:
        target = path_of(f"{archive_dir.rstrip('/')}/{path}")
        files.mkdirs(target.getParent())
        if not files.exists(target) and files.rename(path_of(f"{folder.rstrip('/')}/{path}"), target):
            moved += 1
        else:
            LOG.warning("%s stays in %s: the archive has a file of that name", path, folder)
    return moved
