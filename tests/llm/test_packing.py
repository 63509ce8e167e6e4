"""Packing: exact round trips, capacity, and closeness to the fewest sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirescope.llm import packing, tokens
from hirescope.llm.storage import written_table

SCHEMA = "doc_id long, text string, length string, sequence_id string"


def check_layout(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_whole_texts_come_back_from_their_pieces(spark):
    texts = ["a b", None, "", "word " * 100, "a b", "A<|endoftext|>b\tc\x1cd", "ä" * 50]
    docs = spark.createDataFrame(
        [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "z", None, None)], SCHEMA)
    path = tokens.tokenizer_file()
    plain = Tokenizer.from_file(path)
    pieces = packing.cut_documents(docs, path, 16)
    packed = packing.pack_pieces(written_table(pieces, "test-pieces"), 16).collect()
    check_layout(packed, 16)
    found = defaultdict(list)
    for r in sorted(packed, key=lambda r: r.piece):
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    want = {i: plain.encode(t or "", add_special_tokens=False).ids + [0]
            for i, t in enumerate(texts)}
    assert found == {**want, None: plain.encode("z", add_special_tokens=False).ids + [0]}


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], SCHEMA)
    pieces = packing.cut_documents(docs, tokens.tokenizer_file(), 16)
    packed = packing.pack_pieces(written_table(pieces, "test-pieces"), 16)
    assert packed.columns[-2:] == ["sequence_id", "offset"] and packed.count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_every_piece_and_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(1 + rng.lognormal(4.5, 1.2, 5000).astype(int), 512)
    histogram = np.bincount(lengths, minlength=513)
    plan = packing.plan_packing(histogram, 512)
    used = np.zeros(513, int)
    for content, count in plan:
        assert sum(content) <= 512 and count > 0
        for x in content:
            used[x] += count
    assert (used == histogram).all()
    fewest = -(-lengths.sum() // 512)
    assert sum(count for _, count in plan) <= 1.01 * fewest + 1


def test_one_length_may_hold_most_pieces():
    histogram = np.zeros(101, int)
    histogram[[30, 40, 100]] = [100_000, 3, 7]
    plan = packing.plan_packing(histogram, 100)
    assert sum(count for _, count in plan) <= 33_335 + 7


def test_report_places_every_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = packing.packed_documents_report(spark, folder).collect()
    sequences = check_layout(rows, 2048)
    assert len({r.doc_id for r in rows}) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert sequences <= 1.02 * sum(r.length for r in rows) / 2048 + 1


def test_remembered_words_are_bounded_by_their_length(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_CHARS", 10_000)
    encoder = tokens.WordEncoder(tokens.tokenizer_file())
    texts = [str(n) * 3_000 for n in range(1, 9)] + ["short words", None]
    once = encoder.encode_all(texts)
    assert [encoder.encode_all([text])[0] for text in texts] == once
    assert sum(map(len, encoder._memo)) <= 10_000


def test_words_encoded_together_keep_their_own_ids():
    # Made-up text with the separator and a special token inside and between words.
    texts = ["a|b | || |x one,two <|endoftext|>three", "|", "plain words only", "tab\there \u00e9t\u00e9"]
    encoder = tokens.WordEncoder(tokens.tokenizer_file())
    whole = [encoder._tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)] == whole
