"""Token ids in compressed files that give back single short documents quickly.

Short documents compress badly alone, since nothing has been seen yet. So all share one zstandard
dictionary, trained on id arrays of a sample, and each document is a frame of its own. A file holds

    frames | doc_id and end of each frame (int64, uint64) | number of documents, dictionary's SHA-256

and one document is read with its index entry and its frame. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.llm.encoding import CHARS_AT_ONCE, by_bytes, text_encoder, tokenizer_path
from meadowlark.llm.inputs import documents, saved, texts
from meadowlark.workspace import new_workspace

#: The dictionary learns from so many documents, those with the smallest hashes of their ids, and from so
#: many bytes of each; it holds so many bytes.
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 1 << 16, 1 << 16
_TAIL = "<q32s"
_BATCH = 4 << 20


def _encoded(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[int, bytes]]:
    encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
    for batch in batches:
        for ids, held in by_bytes(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), CHARS_AT_ONCE):
            yield from zip(ids, (data + end for data in encoder.encode(held)), strict=True)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A dictionary for the id arrays of ``docs``; of few documents, their ids themselves."""

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data in _encoded(batches, tokenizer, end_id):
            yield pa.RecordBatch.from_arrays([pa.array([data[:SAMPLE_BYTES]])], names=["ids"])

    chosen = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    samples = [bytes(r["ids"]) for r in chosen.mapInArrow(sample, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``), each with ``end_id`` behind it, by ascending ``doc_id``.

    Returns the list of files in order: ``part, file, start`` (ids in the files before), ``n_ids``. ``folder``
    must be open to every executor through pyarrow: a shared file system, HDFS or an object store. A task
    that runs again writes a file of another name, and the list names those of tasks that succeeded.
    A null or empty text is its end id alone; repeated rows are stored as often as they occur; other
    columns are ignored; no rows give no files.
    """
    plain = texts(docs)
    dictionary = train_dictionary(plain, tokenizer, end_id)
    name = hashlib.sha256(dictionary)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{name.hexdigest()}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, file = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        ids, ends, at, total = [], [], 0, 0
        with store.open_output_stream(f"{root}/{file}", compression=None) as out:
            for doc_id, data in _encoded(batches, tokenizer, end_id):
                at += out.write(compressor.compress(data))
                ids.append(doc_id)
                ends.append(at)
                total += len(data) // 4
            out.write(np.array(ids, "<i8").tobytes() + np.array(ends, "<u8").tobytes())
            out.write(struct.pack(_TAIL, len(ids), name_bytes))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([file]), pa.array([total], pa.int64())], names=["part", "file", "n_ids"])

    name_bytes = name.digest()
    ordered = plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = saved(ordered.mapInArrow(write, "part int, file string, n_ids long"))
    # One row per file, so the running sum is over a short list.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("part", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


class TokenFile:
    """One file of :func:`write_token_files`, open for single documents."""

    def __init__(self, store: fs.FileSystem, root: str, file: str):
        self.source = store.open_input_file(f"{root}/{file}")
        size = self.source.size()
        tail = struct.calcsize(_TAIL)
        n, name = struct.unpack(_TAIL, self.source.read_at(tail, size - tail))
        index = self.source.read_at(16 * n, size - tail - 16 * n)
        self.doc_ids = np.frombuffer(index, "<i8", n)
        self.ends = np.frombuffer(index, "<u8", n, 8 * n).astype(np.int64)
        with store.open_input_file(f"{root}/{name.hex()}.dictionary") as kept:
            dictionary = kept.read()
        if hashlib.sha256(dictionary).digest() != name:
            raise ValueError(f"{root}/{name.hex()}.dictionary isn't the dictionary that {file} was written with")
        self.reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def frames(self, first: int, last: int) -> list[bytes]:
        """The ids of documents ``first`` to ``last`` (exclusive) by place in the file."""
        ends = self.ends[first:last]
        begin = int(self.ends[first - 1]) if first else 0
        data = memoryview(self.source.read_at(int(ends[-1]) - begin, begin))
        starts = [0, *(ends[:-1] - begin).tolist()]
        return [self.reader.decompress(data[a:b]) for a, b in zip(starts, (ends - begin).tolist(), strict=True)]

    def document(self, doc_id: int) -> bytes:
        """The ids of one document; :class:`KeyError` if the file lacks it."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        if at == len(self.doc_ids) or self.doc_ids[at] != doc_id:
            raise KeyError(doc_id)
        return self.frames(at, at + 1)[0]


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: ``doc_id, start, ids``, ``start`` counting ids from the first file on."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                file, start, first = TokenFile(store, root, row["file"]), row["start"], 0
                while first < len(file.ends):
                    begin = file.ends[first - 1] if first else 0
                    last = max(first + 1, int(np.searchsorted(file.ends, begin + _BATCH // 4)))
                    ids = file.frames(first, last)
                    starts = start + np.cumsum([0] + [len(x) // 4 for x in ids])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[first:last]), pa.array(starts[:-1], pa.int64()), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "ids"])
                    start, first = int(starts[-1]), last

    return files.repartition("file").mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table as token files, read back: place, length and checksum of each document."""
    folder = new_workspace(spark, "token_files").path("ids")
    files = write_token_files(documents(spark, tables_dir), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(files, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
