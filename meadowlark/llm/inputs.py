"""Reading the tables that the corpus jobs work on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.operators.windows import spread_small_input
from meadowlark.workspace import checkpoint_root, table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: ``doc_id``, ``text`` and whatever describes a document."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text read as empty, over enough tasks for per-text work."""
    return spread_small_input(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there.

    Cuts the lineage: what follows reads files that survive a lost executor instead of repeating the work.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, but as compressed columns, for wide rows that later steps read in part."""
    path = f"{checkpoint_root(df.sparkSession)}/meadowlark/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
