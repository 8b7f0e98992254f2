"""Token counts of documents, for budgets and length limits, without keeping any token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meadowlark.llm.encoding import CHARS_AT_ONCE, by_bytes, text_encoder, tokenizer_path
from meadowlark.llm.inputs import documents, texts


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    Arrow batches are regrouped by bytes before encoding, and each text is cut where no token can span
    the cut, so one very long text needs no more memory than many short ones. A null text counts as
    empty (0 tokens); repeated rows each get their row; other columns are ignored; no rows give no rows.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for ids, held in by_bytes(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), CHARS_AT_ONCE):
                tokens = encoder.count(held)
                sizes = [len(t.encode()) for t in held]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                     pa.array([n > limit for n in tokens], pa.bool_())],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return texts(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE token counts of the documents table against a context of 1024 tokens."""
    return token_counts(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
