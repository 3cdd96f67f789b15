"""Token ids of a corpus in compact binary files: byte planes of fixed-size blocks.

Documents are tokenized in the order of their ids and their token ids laid end to end.
Every ``BLOCK_IDS`` of them form a block.  A block's 32-bit ids are transposed into four
planes, all lowest bytes first, then the next, and each plane is compressed by itself: the
upper bytes of a small vocabulary take almost no room.

Layout of a folder:

``blocks``  one row a block: ``shard`` and ``block`` (its place), ``n_ids``, ``planes``
            (zstandard frames, lowest byte first), and the ``doc_ids`` and ``doc_lengths``
            of the documents that begin in it.
``index``   one row a block: ``shard``, ``block``, ``n_ids`` and ``first_id``, the number
            of ids before it in the whole corpus.

Both are Parquet, so that Spark commits, lists and reads them on any store.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightrisk.llm.bpe import byte_alphabet
from flightrisk.llm.pretokens import CachedEncoder

BLOCK_IDS = 1 << 16


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of unsigned 32-bit ids, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(np.ascontiguousarray(plane).tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.ascontiguousarray(np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], axis=1)).view("<u4").ravel()


class LibraryEncoder:
    """Whole texts encoded by the ``tokenizers`` library, each word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        spec = json.loads(definition)
        before = spec["pre_tokenizer"] or {}
        self._added = [t["content"] for t in spec["added_tokens"]]
        self._separable = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                           and not before.get("add_prefix_space") and not spec["normalizer"])
        self._model = self._tokenizer.model
        self._shown = byte_alphabet()
        self._cached = CachedEncoder(self._words)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The library's model applied to words, without its record of offsets."""
        tokenize = self._model.tokenize
        shown = [word.decode("latin-1").translate(self._shown) for word in words]
        return [array("I", [t.id for t in tokenize(word)]).tobytes() for word in shown]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        whole = [not self._separable or any(token in text for token in self._added) for text in texts]
        cached = iter(self._cached.encode([text for text, w in zip(texts, whole) if not w]))
        return [self._whole(text) if w else next(cached) for text, w in zip(texts, whole)]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> LibraryEncoder:
    return LibraryEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize ``docs`` into a new ``folder``, each document followed by ``end_id``.

    Null texts count as empty.  Documents stand in ascending order of their id (null
    first), rows with the same id in the order of their texts.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition.value)
        shard = TaskContext.get().partitionId()
        number, rest = 0, bytearray()
        starting: list[tuple[int, object, int]] = []  # place in what is left, id and length

        def cut(size: int) -> pd.DataFrame:
            nonlocal number, starting
            own = [d for d in starting if d[0] < size]
            starting = [(at - size, doc, n) for at, doc, n in starting[len(own):]]
            ids = np.frombuffer(bytes(rest[:4 * size]), "<u4")
            del rest[:4 * size]
            number += 1
            return pd.DataFrame({"shard": [shard], "block": [number - 1], "n_ids": [size], "planes": [to_planes(ids)],
                                 "doc_ids": [[d[1] for d in own]], "doc_lengths": [[d[2] for d in own]]})

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].astype(object), encoder.encode([text or "" for text in batch["text"]])):
                ids += end
                starting.append((len(rest) // 4, None if pd.isna(doc) else doc, len(ids) // 4))
                rest += ids
                while len(rest) >= 4 * BLOCK_IDS:
                    yield cut(BLOCK_IDS)
        if rest:
            yield cut(len(rest) // 4)

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(blocks, f"shard int, block int, n_ids long, planes array<binary>, doc_ids array<{id_type}>, doc_lengths array<long>")
     .write.option("compression", "none").parquet(f"{folder}/blocks"))
    placed = spark.read.parquet(f"{folder}/blocks").select("shard", "block", "n_ids")
    # one row a shard, of which there are as many as tasks
    shards = placed.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    (placed.withColumn("inside", inside).join(before, "shard")
     .select("shard", "block", "n_ids", (F.col("before") + F.col("inside")).alias("first_id"))
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each document of a folder.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.  A task holds one block and one document at a time.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    index = spark.read.parquet(f"{folder}/index").select("shard", "block", "first_id")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_doc, missing, parts = None, 0, []
        for batch in batches:
            for _, row in batch.iterrows():
                ids = from_planes(row["planes"])
                found, at = [], 0
                for doc, length in [(None, 0), *zip(row["doc_ids"], row["doc_lengths"])]:
                    if length:
                        open_doc, missing, parts = (doc, int(row["first_id"]) + at, int(length)), int(length), []
                    if missing:
                        part = ids[at:at + missing]
                        parts.append(part.tobytes())
                        at, missing = at + len(part), missing - len(part)
                        if not missing:
                            found.append((*open_doc, b"".join(parts)))
                if found:
                    yield pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "ids"])

    # blocks of a shard follow each other in one task, since a document may span several
    return (blocks.join(index, ["shard", "block"]).repartition("shard").sortWithinPartitions("shard", "block")
            .mapInPandas(documents, f"doc_id {id_type}, start long, n_tokens long, ids binary"))
