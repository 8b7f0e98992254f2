"""From raw documents to training sequences, one stage after another.

Each stage takes the documents that the one before kept, as ``(spark, docs, tables_dir)``, and returns those that
it keeps, with the same columns. The last returns where each piece of a document stands in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meadowlark.llm.encoding import tokenizer_path
from meadowlark.llm.inputs import documents
from meadowlark.llm.near_copies import one_of_each_group
from meadowlark.llm.packing import pack
from meadowlark.llm.personal_data import masked
from meadowlark.llm.quality import good_texts
from meadowlark.llm.repeated_passages import without_repeats
from meadowlark.workspace import new_workspace


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return good_texts(docs, "v1")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand in a document with a smaller id."""
    return without_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is stored before the next reads it."""
    workspace = new_workspace(spark, "corpus")
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stored = workspace.path(f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
