"""SentencePiece encoding that maps every piece to its bytes in the original text, and decoding.

A model first normalises text through its compiled character map: at each place the longest
matching entry is replaced.  The normaliser here keeps, for every normalised byte, the source
offset it came from, so that pieces of the normalised text become spans of the original.

Null texts encode like empty ones.  Models are passed as file paths; the file's content
travels with the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelstat.llm.text_arrays import documents

MODEL_FILE = "piece_bpe_32k.model"
ROWS_AT_ONCE = 200
#: The visible sign that stands for a space in pieces.
SPACE_MARK = "▁"


def model_bytes(path: str | None = None) -> bytes:
    """Content of a model file; by default the 32k model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class CharacterMap:
    """The compiled map of a model: a double-array trie of replaced strings, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``start``."""
        units, found = self.units, None
        if not units:
            return None
        node = _offset(units[0])
        for place in range(start, len(text)):
            node ^= text[place]
            if node >= len(units) or units[node] & 0x800000FF != text[place]:
                break
            leaf = units[node] >> 8 & 1
            node ^= _offset(units[node])
            if leaf:
                found = place + 1 - start, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]


def _offset(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


class Normalizer:
    """Normalises text as a model does and records where each byte came from."""

    def __init__(self, model: bytes):
        spec = ModelProto.FromString(model).normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.dummy_prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.mark = SPACE_MARK.encode() if spec.escape_whitespaces else b" "

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and the source offset of each of them and of the end."""
        data, source = self._mapped(text)
        raw = np.frombuffer(data, np.uint8)
        space = raw == 0x20
        if self.trim:
            keep = ~(space & np.r_[True, space[:-1]])
            if keep.any() and space[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            raw, source, space = raw[keep], np.r_[source[:-1][keep], source[-1]], space[keep]
        if not len(raw):
            return b"", source[-1:]
        widths = np.where(space, len(self.mark), 1)
        data = raw.tobytes().replace(b" ", self.mark)
        source = np.r_[np.repeat(source[:-1], widths), source[-1]]
        if self.dummy_prefix:
            data, source = self.mark + data, np.r_[np.full(len(self.mark), source[0]), source]
        return data, source

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        if self.map is None:
            return text, np.arange(len(text) + 1)
        parts, source, place = [], [], 0
        while place < len(text):
            found = self.map.longest(text, place)
            if found:
                length, part = found
                source += [place] * len(part)
            else:
                length = 1 + sum(text[place] >= least for least in (0xC0, 0xE0, 0xF0))
                part = text[place : place + length]
                source += range(place, place + length)
            parts.append(part)
            place += length
        return b"".join(parts), np.array([*source, len(text)])


class Encoder:
    """A loaded model: ids of texts and the source offset at which each piece ends."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.normalize = Normalizer(model)
        self.unknown = self.processor.unk_id()
        pieces = range(self.processor.vocab_size())
        self.widths = np.array(
            [
                1 if self.processor.is_byte(i) else 0 if self.processor.is_control(i) else len(self.processor.id_to_piece(i).encode())
                for i in pieces
            ]
        )

    def encode(self, text: str, begin: bool, end: bool) -> np.ndarray:
        return np.array(self.processor.encode(text, add_bos=begin, add_eos=end), "<u4")

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Byte offsets in ``text`` at which its pieces end; each begins where the one before ends."""
        _, source = self.normalize(text.encode())
        widths = self.widths[ids]
        if (ids == self.unknown).any():
            # an unknown piece has no fixed width: take it from the piece text that the library reports
            shown = iter(self.processor.encode(text, return_type="proto").pieces)
            widths = np.array([0 if self.processor.is_control(int(i)) else len(next(shown).piece.encode()) for i in ids])
        return source[np.minimum(np.cumsum(widths), len(source) - 1)]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """The loaded model, kept from batch to batch."""
    return Encoder(model)


def _by_rows(column: pa.Array) -> Iterator[pa.Array]:
    """Short stretches of a column: lists of ids take many times the memory of their packed form."""
    return (column.slice(start, ROWS_AT_ONCE) for start in range(0, len(column), ROWS_AT_ONCE))


def encode(text: str, model: bytes, begin: bool = True, end: bool = True) -> Column:
    """Struct of ``ids`` and ``ends`` and of ``decoded``, the text that the ids stand for.

    ``ids`` and ``ends`` are packed as little-endian unsigned 32-bit integers, so they take
    four bytes a token on the way through Spark and into files.
    """

    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded = encoder(model)
        for part in (part for column in columns for part in _by_rows(column)):
            texts = [value or "" for value in part.to_pylist()]
            ids = [loaded.encode(value, begin, end) for value in texts]
            ends = [loaded.ends(value, own).astype("<u4").tobytes() for value, own in zip(texts, ids, strict=True)]
            decoded = [loaded.processor.decode(own.tolist()) for own in ids]
            fields = [pa.array([own.tobytes() for own in ids], pa.binary()), pa.array(ends, pa.binary()), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(fields, ["ids", "ends", "decoded"])

    return F.arrow_udf(encoded, "struct<ids binary, ends binary, decoded string>").asNondeterministic()(F.col(text))


def decode(ids: str | Column, model: bytes) -> Column:
    """Text of packed ids; null stays null."""

    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded = encoder(model).processor
        for part in (part for column in columns for part in _by_rows(column)):
            yield pa.array([None if value is None else loaded.decode(np.frombuffer(value, "<u4").tolist()) for value in part.to_pylist()], pa.string())

    return F.arrow_udf(decoded, "string").asNondeterministic()(ids)


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs`` its doc_id, token count, and digests of the ids and of the decoded text."""
    return docs.select("doc_id", encode("text", model).alias("pieces")).select("doc_id", "pieces.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("ends", 256).alias("ends_sha256"),
    )


def run_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, for checking an encoded corpus against its source."""
    return encoded_documents(documents(spark, data_dir), model_bytes())
