"""Tokenizers against their library, and trained models on held-out texts."""

import math
import os
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from reelstat.llm import language_model
from reelstat.llm.language import INITIAL, DistinctWords, fit_languages, language, letter_pieces, run_document_languages
from reelstat.llm.language_model import text_scores
from reelstat.llm.quality_model import FactorisationMachine, Features, fit_quality, quality_score, run_document_quality
from reelstat.llm.sentence_pieces import CharacterMap, Encoder, decode, encode, model_bytes
from reelstat.llm.text_arrays import SpanHashes, mix
from reelstat.llm.token_counts import TokenCounter, as_unigram
from reelstat.sources.tables import read_table
from tests.llm.conftest import table


def test_encoding_equals_the_library_and_covers_the_source(spark, texts):
    model = model_bytes()
    library = SentencePieceProcessor(model_proto=model)
    coded = table(spark, texts).select("doc_id", encode("text", model).alias("c")).select("doc_id", "c.*", decode(F.col("c.ids"), model).alias("again"))
    for row in coded.collect():
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == row.again == library.decode(ids)
        ends = np.frombuffer(row.ends, "<u4")
        assert (np.diff(ends.astype(int)) >= 0).all() and ends[-1] == len(text.encode())


def test_pieces_project_to_the_surfaces_the_library_reports():
    encoder = Encoder(model_bytes())
    for text in ("Hello  world", " é and\nmore ", "日本 x"):
        ids = encoder.encode(text, False, False)
        ends = encoder.ends(text, ids)
        surfaces = [text.encode()[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        pieces = encoder.processor.encode(text, return_type="proto").pieces
        assert all(piece.surface.encode() == own for piece, own in zip(pieces, surfaces, strict=True) if not piece.piece.startswith("<0x"))


def test_character_map_takes_the_longest_entry():
    from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=False, escape_whitespaces=False)
    mapping = CharacterMap(NormalizerSpec.FromString(normalizer.serialized_normalizer_spec()).precompiled_charsmap)
    for text in ("\ufb01", "\u2460", "\u212b", "\u00bd"):
        length, replaced = mapping.longest(text.encode(), 0)
        assert (length, replaced.decode()) == (len(text.encode()), normalizer.normalize(text))
    assert mapping.longest(b"plain", 0) is None


def test_token_counts_equal_the_unigram_library(texts):
    model = as_unigram(model_bytes())
    library, count = SentencePieceProcessor(model_proto=model), TokenCounter(model)
    for text in texts:
        assert count(text or "") == len(library.encode(text or ""))


def test_factorisation_machine_sums_all_pairs():
    rng = np.random.default_rng(1)
    machine = FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    value = rng.normal(size=6)
    pairs = sum(machine.vectors[i] @ machine.vectors[j] * value[i] * value[j] for i in range(6) for j in range(i))
    found = Features(np.zeros(6, int), np.arange(6), value)
    assert machine.sums(1, found)[0][0] == pytest.approx(0.3 + machine.weights @ value + pairs)


def test_quality_model_separates_held_out_texts(spark, sf001):
    rows = run_document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").where("held_out and quality is not null").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.93


def test_quality_model_learns_from_one_text_for_each_id(spark, monkeypatch):
    docs = table(spark, [f"text {i}" for i in range(60)]).withColumn("doc_id", F.least("doc_id", F.lit(2)))
    monkeypatch.setattr("reelstat.llm.quality_model.fit", lambda known, texts, size: (len(known), len(texts)))
    assert fit_quality(docs, spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id long, quality int")) == (3, 3)


def test_quality_scores_without_labels_and_for_empty_texts(spark, texts):
    docs = table(spark, texts)
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [row[0] for row in docs.select(quality_score("text", model)).collect()]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)


def test_languages_of_held_out_texts(spark, sf001):
    rows = run_document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").where("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97


def test_word_probabilities_sum_all_segmentations_at_any_length_and_scale():
    vocabulary = letter_pieces(model_bytes())
    text = ("the" * 40 + " house " + "ሀ" * 30 + " and").encode()
    words = DistinctWords(np.frombuffer(text, np.uint8), np.array([0, len(text)]), vocabulary)
    # probabilities as small as a very large collection gives to what it never saw
    pieces = np.random.default_rng(2).uniform(1e-14, 1e-12, (vocabulary.size, 2))
    found = words.log_probabilities(pieces)
    assert np.isfinite(found).all()
    for word, place in zip(text.split(), words.word, strict=True):
        data = np.frombuffer(word, np.uint8)
        hashes, exact = SpanHashes(data), [[Fraction(pieces[256, i])] for i in (0, 1)]
        for end in range(1, len(word) + 1):
            begins = np.arange(end)
            ids = vocabulary.find(hashes.of(begins, np.full(end, end)))
            ids[-1] = data[end - 1]
            initial = vocabulary.find(mix(hashes.of(np.array([0]), np.array([end])) ^ INITIAL))[0]
            for i, own in enumerate(exact):
                whole = Fraction(pieces[initial, i]) if initial >= 0 else 0
                own.append(whole + sum(own[begin] * Fraction(pieces[ids[begin], i]) for begin in begins if ids[begin] >= 0))
        expected = [math.log(own[-1].numerator) - math.log(own[-1].denominator) for own in exact]
        assert found[place] == pytest.approx(expected, rel=1e-9)


def test_texts_without_letters_are_undetermined(spark):
    docs = table(spark, ["the old house", "das alte Haus", "12 + 3", None, "", "–"], ["en", "de", "en", "de", None, None])
    found = [row[0] for row in docs.orderBy("doc_id").select(language("text", fit_languages(docs)).alias("f")).collect()]
    assert [own.language for own in found] == ["en", "de", "und", "und", "und", "und"]
    assert {own[0] for own in docs.select(language("text", fit_languages(docs.limit(0))).language).collect()} == {"und"}


def test_word_frequency_score_is_exact_and_the_model_is_normalised(spark, texts):
    docs = table(spark, texts)
    training = docs.where("doc_id % 3 > 0")
    rows = {row.doc_id: row for row in text_scores(docs, training).collect()}
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(token for i, own in enumerate(tokens) if i % 3 for token in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        expected = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(token in counts for token in own), total)
        assert rows[i].base_score == pytest.approx(expected)
        assert rows[i].score < 0
    assert text_scores(docs, docs.limit(0)).count() == len(texts)


def test_model_predicts_every_word_that_occurs_often_enough(spark):
    # made-up pairs: each first word foretells the second, and all words are equally frequent
    pairs = [f"a{i} b{i}" for i in range(1500)]
    docs = table(spark, [" ".join(pairs[(i * step) % 1500] for i in range(1, 1500)) for step in range(1, 90) if math.gcd(step, 1500) == 1] * 2 + pairs)
    rows = text_scores(docs.where("n_chars < 20"), docs.where("n_chars > 20")).collect()
    assert len(rows) == 1500
    assert np.mean([row.score > row.base_score + 0.5 for row in rows]) > 0.9


def test_scores_do_not_depend_on_the_number_of_partitions(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    held_out = docs.where("doc_id % 5 = 1")
    means = []
    for parts in (2, 50):
        sums = text_scores(held_out, docs.where("doc_id % 5 <> 1").repartition(parts)).selectExpr("sum(score)", "sum(base_score)", "sum(n_tokens)").first()
        means.append(sums[0] / sums[2])
        assert means[-1] > sums[1] / sums[2] + 0.05
    assert means[0] == pytest.approx(means[1], abs=0.01)


def test_tokenizer_folder_comes_from_the_environment(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    expected = model_bytes(path)
    assert model_bytes() == expected


def test_probabilities_of_all_words_add_up_to_one():
    """Over the codes after any other one, and over the words that share a code."""
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.01, (language_model.CODES, language_model.CODES)).astype(np.float32)
    words = rng.integers(1, 9, language_model.CODES)
    weights = counts.sum(axis=0) + 0.5 * words + 0.5
    chances = np.exp(language_model.fit_model(counts, weights).log_probabilities())
    assert chances.sum(axis=1) == pytest.approx(1, abs=1e-4)
    # each code's words have half a count more than they occur, and so has one unseen word
    assert (chances / weights) @ (counts.sum(axis=0) + 0.5 * words + 0.5) == pytest.approx(1, abs=1e-4)


def test_codes_count_every_word_once(spark, texts):
    counts = language_model.word_counts(table(spark, texts))
    frequent = language_model._lookup(counts.sort(F.desc("n")).limit(5).toArrow())
    assert language_model._words_by_code(counts, frequent).sum() == counts.count()
    table_of_pairs = language_model.pair_counts(table(spark, texts), "text", frequent)
    assert table_of_pairs.sum() == counts.agg(F.sum("n")).first()[0]
