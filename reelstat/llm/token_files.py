"""Token ids of a corpus in compact binary files that can be read at any place.

Every id takes as many bits as the largest id of the vocabulary needs.  A file holds

* blocks of 65,536 ids each (the last one may hold fewer), packed from the lowest bit up,
* the documents in it, as an Arrow stream with their id and number of tokens,
* the byte offset of each block (signed 64-bit integers),
* and a trailer: number of ids, size of the document list, number of blocks, bits per id, mark.

All integers are little-endian.  Spark ends each block, and the file, with one newline byte.
Files follow each other in the order of their names, and so do the documents, by id.

Null and empty texts hold the end id alone.  Documents without an id come first; rows with the
same id are kept, in the order of their texts' hashes.  A very long text is spread over blocks
like any other, but its ids have to fit in the memory of one task.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.text_arrays import documents, written
from reelstat.session import new_workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
TEXTS_AT_ONCE = 500
TRAILER = "<QQII8s"
MARK = b"TOKENIDS"
#: How byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_json(path: str | None = None) -> bytes:
    """Content of a tokenizer file; by default the 50k vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def byte_level_encoding(tokenizer: bytes) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer file, in the form of the faster library.

    The files write bytes that don't print as characters from 256 on, in order.
    """
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (byte for byte in range(256) if byte not in printing)
    byte_of = {chr(byte): byte for byte in printing} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    content = json.loads(tokenizer)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Ids of texts; very long runs of white space are too deep for the faster library and go to the other."""

    def __init__(self, tokenizer: bytes):
        self.fast, self.plain = byte_level_encoding(tokenizer), Tokenizer.from_buffer(tokenizer)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoder(tokenizer: bytes) -> Encoder:
    """The loaded tokenizer, kept from task to task."""
    return Encoder(tokenizer)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of every id, without gaps."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(data: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, reading only the bytes they lie in."""
    first = start * bits // 8
    spread = np.unpackbits(data[first : -(-stop * bits // 8)], bitorder="little")[start * bits - first * 8 :]
    whole = np.zeros((stop - start, 32), np.uint8)
    whole[:, :bits] = spread[: (stop - start) * bits].reshape(-1, bits)
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """One token file, given as bytes or as ``numpy.memmap(path)``; only what is asked for is unpacked."""

    def __init__(self, data: bytes | np.ndarray):
        self.data = np.frombuffer(data, np.uint8) if isinstance(data, bytes | memoryview) else data
        end = len(self.data) - 1 - struct.calcsize(TRAILER)
        self.count, listed, blocks, self.bits, mark = struct.unpack(TRAILER, self.data[end:-1].tobytes())
        if mark != MARK:
            raise ValueError("not a file of token ids")
        self.offsets = self.data[end - 8 * blocks : end].view("<i8") if blocks else np.empty(0, np.int64)
        with pa.ipc.open_stream(self.data[end - 8 * blocks - listed : end - 8 * blocks].tobytes()) as stream:
            self.documents = stream.read_all()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids at places ``start`` to ``stop`` of this file."""
        parts = [np.empty(0, "<u4")]
        while start < stop:
            block, inside = divmod(start, BLOCK_IDS)
            last = min(BLOCK_IDS, inside + stop - start)
            parts.append(unpack(self.data[self.offsets[block] :], self.bits, inside, last))
            start += last - inside
        return np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Encode ``docs``, end each text with ``end_id``, and write the ids to ``folder`` in the order of ``doc_id``.

    Texts are dealt out by ranges of ids, so every task writes the file that follows the one
    before.  The number of files follows from the amount of text.
    """
    id_type = docs.schema[doc_id].dataType

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        bits = max(encode.fast.max_token_value, end_id).bit_length()
        names, lengths, offsets, waiting, held, at = [], [], [], [], 0, 0

        def block(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal at
            offsets.append(at)
            packed = pack(ids, bits)
            at += len(packed) + 1
            return pa.record_batch([pa.array([packed], pa.binary())], ["record"])

        for batch in batches:
            names.append(batch.column(0))
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for value in batch.column(1).slice(first, TEXTS_AT_ONCE).to_pylist():
                    ids = np.append(encode.ids(value or ""), np.uint32(end_id))
                    lengths.append(len(ids))
                    waiting.append(ids)
                    held += len(ids)
                    if held >= BLOCK_IDS:
                        ids = np.concatenate(waiting)
                        full = held - held % BLOCK_IDS
                        yield from (block(ids[place : place + BLOCK_IDS]) for place in range(0, full, BLOCK_IDS))
                        waiting, held = [ids[full:]], held - full
        if not lengths:
            return
        if held:
            yield block(np.concatenate(waiting))
        listed = pa.table({"doc_id": pa.chunked_array(names), "n_tokens": pa.array(lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, listed.schema) as stream:
            stream.write_table(listed)
        index = sink.getvalue().to_pybytes()
        trailer = struct.pack(TRAILER, sum(lengths), len(index), len(offsets), bits, MARK)
        yield pa.record_batch([pa.array([index + np.array(offsets, "<i8").tobytes() + trailer], pa.binary())], ["record"])

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    named = docs.select(F.col(doc_id).cast(id_type).alias("id"), F.col(text).alias("text"))
    ranges = named.repartitionByRange(*order).sortWithinPartitions(*order)
    # a text file takes the bytes of a string as they are
    ranges.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.text(folder)


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Documents of all files in ``folder``: id, place of the first token in the corpus, and packed ids' CRC-32.

    ``start`` counts the tokens of all documents before; ``ids_crc32`` covers the ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                file = TokenFile(memoryview(content.as_buffer()))
                lengths = file.documents["n_tokens"].to_numpy()
                starts = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(file.ids(start, start + length)) for start, length in zip(starts.tolist(), lengths.tolist(), strict=True)]
                table = pa.table([pa.repeat(name, len(lengths)), file.documents["doc_id"], starts, lengths, pa.array(sums, pa.int64())], names=["file", "doc_id", "start", "n_tokens", "ids_crc32"])
                yield from table.to_batches(10_000)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    found = written(files.mapInArrow(read, f"file string, doc_id {id_type}, start long, n_tokens long, ids_crc32 long"), "token_files_read")
    # one row a file
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    earlier = sizes.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"))
    return found.join(F.broadcast(earlier), "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and list, from the files, where each document lies."""
    folder = new_workspace(spark, "token_files")
    write_token_files(documents(spark, data_dir), folder, tokenizer_json())
    return read_token_files(spark, folder)
