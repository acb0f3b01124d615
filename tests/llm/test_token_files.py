import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstat.llm import token_files
from tests.llm.conftest import table


def test_packed_ids_come_back_from_any_place():
    rng = np.random.default_rng(1)
    for bits in (1, 7, 16, 17, 32):
        ids = rng.integers(0, 1 << bits, 1000, dtype=np.uint64).astype("<u4")
        packed = np.frombuffer(token_files.pack(ids, bits), np.uint8)
        assert len(packed) == -(-1000 * bits // 8)
        for start, stop in ((0, 1000), (0, 0), (999, 1000), (13, 14), (5, 777)):
            assert np.array_equal(token_files.unpack(packed, bits, start, stop), ids[start:stop])


def test_files_hold_what_the_tokenizer_library_gives(spark, texts, tmp_path):
    """Also for texts that span several blocks, special tokens and long white space, all made up for the test."""
    rng = random.Random(5)
    odd = ["<|endoftext|>x <|endoftext|>", " " * 300_000, "don't  stop\n\n 12ab", "".join(chr(rng.randrange(32, 0xD000)) for _ in range(5000)), "word " * 90_000]
    texts = texts + odd
    docs = table(spark, texts)
    token_files.write_token_files(docs, str(tmp_path / "ids"), token_files.tokenizer_json())
    found = {row.doc_id: row for row in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    library = Tokenizer.from_buffer(token_files.tokenizer_json())
    start = 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert len(found) == len(texts)

    # any stretch of a file can be read by itself
    name = max((tmp_path / "ids").glob("part-*"), key=os.path.getsize)
    file = token_files.TokenFile(np.memmap(name, np.uint8))
    whole = file.ids(0, file.count)
    assert file.count > token_files.BLOCK_IDS
    assert np.array_equal(file.ids(token_files.BLOCK_IDS - 3, token_files.BLOCK_IDS + 5), whole[token_files.BLOCK_IDS - 3 :][:8])


def test_missing_and_repeated_ids_and_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (3, "c"), (3, "c"), (None, None), (1, "")], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "some"), token_files.tokenizer_json())
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "some")).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, None, 1, 3, 3]
    assert sorted(row.n_tokens for row in found[:2]) == [1, 3]
    token_files.write_token_files(docs.where("false"), str(tmp_path / "none"), token_files.tokenizer_json())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_other_files_are_refused():
    with pytest.raises(ValueError):
        token_files.TokenFile(b"x" * 100)
