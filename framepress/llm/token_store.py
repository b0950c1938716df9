"""Token ids of a corpus in compact binary files that give quick access to single documents.

Short documents compress badly alone, so all of them share one zstandard
dictionary, trained on the id arrays of a bounded number of documents. Each
document is a frame of its own; a reader fetches one without its neighbours.

A shard file holds, in this order:

- ``MAGIC``, the SHA-256 of the dictionary (32 bytes) and the bytes per id (1 byte);
- one frame per document, in ascending document order;
- an index with one entry per document: id, offset, frame length, token count, has-id flag;
- the number of index entries (8 bytes).

Integers are little-endian. ``shards`` (a Parquet table beside the shard files)
lists the files of finished tasks in corpus order with the number of tokens
before each, so files left by a lost or repeated task are never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framepress.llm import tokenizing
from framepress.llm.common import small_batches
from framepress.session import new_run_dir

MAGIC = b"TOKENS01"
HEAD = len(MAGIC) + 33
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u4"), ("n_tokens", "<u4"), ("has_id", "u1")])
SHARD_BYTES = 64 * 2**20


def train_dictionary(arrays: list[bytes], size: int = 32_768) -> bytes:
    """A zstandard dictionary for ``arrays``; empty if they are too few or too small to train one."""
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


class ShardWriter:
    """Writes one shard file, document by document."""

    def __init__(self, uri: str, dictionary: bytes, id_bytes: int):
        files, path = _open(uri)
        self.uri, self.out, self.index, self.at = uri, files.open_output_stream(path), [], HEAD
        self.out.write(MAGIC + hashlib.sha256(dictionary).digest() + bytes([id_bytes]))
        self.frames = zstandard.ZstdCompressor(3, dict_data=_dictionary(dictionary), write_content_size=True)
        self.id_bytes = id_bytes

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        frame = self.frames.compress(ids.astype(f"<u{self.id_bytes}").tobytes())
        self.out.write(frame)
        self.index.append((doc_id or 0, self.at, len(frame), len(ids), doc_id is not None))
        self.at += len(frame)

    def close(self) -> tuple[str, int, int]:
        self.out.write(np.array(self.index, INDEX).tobytes() + struct.pack("<q", len(self.index)))
        self.out.close()
        return self.uri, len(self.index), sum(x[3] for x in self.index)


class ShardReader:
    """Reads documents of one shard file, all in order or one by its place."""

    def __init__(self, uri: str, dictionary: bytes):
        files, path = _open(uri)
        self.file = files.open_input_file(path)
        head = self.file.read(HEAD)
        if head[: len(MAGIC)] != MAGIC or head[len(MAGIC) : -1] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{uri} is not a shard written with this dictionary")
        self.id_type = np.dtype(f"<u{head[-1]}")
        size = self.file.size()
        self.file.seek(size - 8)
        (n,) = struct.unpack("<q", self.file.read(8))
        self.file.seek(size - 8 - n * INDEX.itemsize)
        self.index = np.frombuffer(self.file.read(n * INDEX.itemsize), INDEX)
        self.frames = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def document(self, place: int) -> np.ndarray:
        entry = self.index[place]
        self.file.seek(int(entry["offset"]))
        return np.frombuffer(self.frames.decompress(self.file.read(int(entry["length"]))), self.id_type)


def write_tokens(docs: DataFrame, definition: str, end_id: int, dictionary_docs: int = 500) -> str:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write shard files; returns their folder.

    ``end_id`` closes each document; a null text is an empty one. Documents lie in
    ascending ``doc_id`` order, null ids first; rows that repeat an id keep a place
    each, in any order. Other columns are ignored. An empty table gives a folder
    without shards. The dictionary is trained on ``dictionary_docs`` documents, drawn by a hash of their text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "tokens")
    id_bytes = 2 if max(tokenizing.encoder(definition).tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_hash", F.xxhash64("text"))

    def serialize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizing.encoder(definition).encode
        for batch in batches:
            yield pd.DataFrame({"ids": [np.frombuffer(encode(t), "<u4").astype(f"<u{id_bytes}").tobytes() for t in batch["text"]]})

    sample = texts.orderBy("_hash").limit(dictionary_docs).select("text").mapInPandas(serialize, "ids binary")
    dictionary = train_dictionary([bytes(r.ids) for r in sample.collect()])
    end = np.array([end_id], "<u4")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, shard, n = tokenizing.encoder(definition).encode, TaskContext.get().partitionId(), None, 0
        for batch in batches:
            done = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if shard is None:
                    shard = ShardWriter(f"{folder}/{uuid.uuid4().hex}.tokens", dictionary, id_bytes)
                shard.add(None if doc_id is pd.NA else int(doc_id), np.concatenate([np.frombuffer(encode(text), "<u4"), end]))
                if shard.at > SHARD_BYTES:
                    done.append((part, n, *shard.close()))
                    shard, n = None, n + 1
            if done:
                yield pd.DataFrame(done, columns=columns)
        if shard is not None:
            yield pd.DataFrame([(part, n, *shard.close())], columns=columns)

    columns = ["part", "place", "uri", "docs", "tokens"]
    make_folder(folder)
    # The hash spreads rows that share an id or have none.
    ordered = texts.repartitionByRange("doc_id", "_hash").sortWithinPartitions("doc_id", "_hash").drop("_hash")
    written = ordered.mapInPandas(write, "part int, place int, uri string, docs long, tokens long")
    with small_batches(spark):
        written.write.parquet(f"{folder}/written")
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/written").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    shards.withColumn("dictionary", F.lit(bytearray(dictionary))).write.parquet(f"{folder}/shards")
    return folder


def make_folder(uri: str) -> None:
    files, path = _open(uri)
    files.create_dir(path, recursive=True)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read shard files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the document's ids, its end id included, as little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/shards")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start, dictionary in zip(batch["uri"], batch["start"], batch["dictionary"]):
                shard = ShardReader(uri, bytes(dictionary))
                counts = shard.index["n_tokens"].astype("int64")
                sums = [zlib.crc32(shard.document(i).astype("<u4").tobytes()) for i in range(len(counts))]
                ids = pd.array(shard.index["doc_id"], "Int64")
                ids[shard.index["has_id"] == 0] = pd.NA
                yield pd.DataFrame({"doc_id": ids, "start": start + counts.cumsum() - counts, "n_tokens": counts, "ids_crc32": sums})

    spread = shards.select("uri", "start", "dictionary").repartition(max(1, min(shards.count(), spark.sparkContext.defaultParallelism * 4)))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
