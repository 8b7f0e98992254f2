"""File readers: CSV with inferred, declared or text-only schemas, columnar tables by path, folder listings.

Landing-zone CSV convention: an unquoted empty field is NULL and a quoted empty field ``""`` is an
empty string, which is how Spark's CSV writer encodes them. Spark's reader folds both into NULL by
default, so text-preserving reads here set ``nullValue`` to the ``\\N`` marker: only unquoted empty
fields (and a literal ``\\N``) are NULL. No reader trims white space.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Reader options that keep text exactly as written (see module docstring).
TEXT_PRESERVING = {
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A backslash is an ordinary character; a doubled quote inside a quoted field is one quote.
QUOTES_ONLY = {"escape": '"'}


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark lists many files or folders with a few tasks per core. Otherwise each path gets a task of its own,
    which takes far longer to start than to run."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_csv_inferred(spark: SparkSession, path: str, schema: StructType | str | None = None,
                      text_columns: Collection[str] = ()) -> DataFrame:
    """CSV with a header. Types are inferred unless ``schema`` is given; ``text_columns`` stay text in any case, so
    that a name such as ``007`` keeps its zeros.

    Inference reads every row once before the job proper, since a type guessed from some rows can turn
    later values into NULL; with a known schema pass it instead and the extra pass disappears.
    """
    reader = spark.read.options(header="true", **TEXT_PRESERVING)
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred = reader.option("inferSchema", "true").csv(path)
    if not text_columns:
        return inferred
    fields = [StructField(f.name, StringType()) if f.name in text_columns else f for f in inferred.schema]
    return reader.option("inferSchema", "false").schema(StructType(fields)).csv(path)


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: str, recursive: bool = True) -> DataFrame:
    """CSV bound to a declared schema by position, by the rules of :func:`typed_lines`."""
    return typed_lines(spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path), schema)


def typed_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Lines of CSV files, as the text source reads or streams them, bound to a declared schema by position.

    The first line of every file is a header and is skipped whatever it says, even if it is empty; other empty lines are
    skipped; a value that does not fit its type becomes NULL without failing the load; fields beyond
    the schema are ignored and missing ones are NULL.
    """
    # Spark's CSV source drops empty lines before it takes the header, and so would lose a row after an empty first line.
    starts = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")).otherwise(0)
    data = lines.select("value", starts.alias("file")).mapInArrow(_without_first_lines, "value STRING")
    return data.where(F.col("value") != "").select(F.from_csv("value", schema, QUOTES_ONLY).alias("fields")).select("fields.*")


def _without_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first of each run of rows with one ``file``, which names a file in its first split and is 0 in others."""
    before = 0
    for batch in batches:
        if batch.num_rows:
            file = batch["file"].to_numpy()
            header = (np.diff(file, prepend=before) != 0) & (file != 0)
            before = file[-1]
            yield batch.select(["value"]).filter(pa.array(~header))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and every column as text: no inference, no trimming, no case change."""
    return spark.read.options(header="true", **TEXT_PRESERVING).csv(path)


def read_path_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A columnar table addressed by its directory."""
    return spark.read.format(fmt).load(path)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under ``folder``: path relative to it, file name and size in bytes.

    The binary-file source lists the folder in parallel and reads no content unless the content
    column is selected; hidden files (``.`` or ``_`` prefixes) and empty files are skipped.
    """
    root = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return root.select(
        relative_path(F.col("path"), folder).alias("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
        F.col("length").cast("bigint").alias("size"),
    )


def relative_path(path: Column, folder: str) -> Column:
    """``path``, fully qualified as Spark reports it (``file:/...``, ``hdfs://...``), from ``folder`` on."""
    return F.regexp_replace(path, r"^.*?" + re.escape(_strip_scheme(folder.rstrip("/"))) + "/", "")


def _strip_scheme(path: str) -> str:
    if "://" in path:
        path = path.split("://", 1)[1]
        path = path[path.index("/"):] if "/" in path else ""
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return "/" + path.lstrip("/")
