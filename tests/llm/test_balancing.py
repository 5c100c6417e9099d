"""Balanced windows: exact round trips of all tokens, full windows, and differencing on known cases."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import balancing
from fleetlens.llm.tokens import default_tokenizer


def test_every_token_lies_once_in_a_full_window(spark, monkeypatch):
    monkeypatch.setattr(balancing, "GROUP", 4)
    tokenizer, rng = Tokenizer.from_file(default_tokenizer()), random.Random(1)
    texts = {k: " ".join(rng.choices(["red", "fish", "swims", "Élan", "42"], k=rng.choice([1, 9, 30, 200]))) for k in range(120)}
    texts |= {200: None, 201: "", 202: "fish " * 20_000, 203: texts[5]}
    rows = [(k, text, 1, "x") for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, offset string").coalesce(2)
    pieces = balancing.pack_windows(docs, default_tokenizer(), size=64).collect()

    documents, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        documents[p.doc_id].append(p)
        windows[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in texts.items():
        own = sorted(documents[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for parts in windows.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *[n for _, n in parts[:-1]]]).tolist()
        total = sum(n for _, n in parts)
        assert total <= 64 and total & total - 1 == 0


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    pieces = balancing.pack_windows(docs.coalesce(1), default_tokenizer(), size=8)
    assert sorted((p.doc_id or 0, p.length) for p in pieces.groupBy("doc_id").agg({"length": "sum"}).toDF("doc_id", "length").collect()) == [(0, 3), (1, 6)]
    assert balancing.pack_windows(docs.limit(0), default_tokenizer()).collect() == []


def test_differencing():
    # The textbook case: 8, 7, 6, 5 and 4 split into 16 and 14.
    assert sorted(np.bincount(balancing.near_equal([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4]).tolist()) == [14, 16]
    rng = random.Random(3)
    lengths = [rng.randint(1, 100) for _ in range(2000)]
    sums = np.bincount(balancing.near_equal(lengths, 50), lengths, 50)
    assert sums.max() - sums.min() <= 2


@pytest.mark.parametrize("lengths,size,windows", [([5, 5, 5], 8, 3), ([4, 4, 4, 4], 8, 2), ([8], 8, 1), ([], 8, 1), ([3] * 7, 8, 4)])
def test_more_windows_where_whole_lengths_do_not_fit(lengths, size, windows):
    count, window = balancing.fit_windows(lengths, size)
    assert count == windows and len(window) == len(lengths)
