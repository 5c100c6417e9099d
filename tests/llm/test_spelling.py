"""Word counts and spelling groups against plain loops over all pairs."""

import random
import re
import zlib
from collections import Counter

import pytest

from fleetlens.llm import spelling


def near(a, b):
    """One letter inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def grouped(counts, times=5):
    out = {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        usual = best is not None and counts[best] >= times * n
        out[word] = best if usual else None, n, len(others), counts[best] if usual else None
    rows = []
    for word, (form, *figures) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.append((word, form, root, *figures))
    return sorted(rows)


@pytest.mark.parametrize("block", [2048, 3])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(4)
    words = {"".join(rng.choice("abeé") for _ in range(rng.randint(4, 7))) for _ in range(250)} | {"zzzzzz", "Éabcde"}
    counts = {word: rng.choice([5, 5, 6, 30, 200, 5000]) for word in words}
    result = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, result.collect())) == grouped(counts)


def counted(rows, least_letters=6, least_count=5):
    total = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if check % 199 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            total[run] += 1
    return {w: n for w, n in total.items() if len(w) >= least_letters and n >= least_count}


def test_counts_and_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 40)
    rng = random.Random(2)
    vocabulary = ["Straße", "ÉCOLES", "écoles", "natürlich", "letters", "lettres", "short", "x1y2z3", "ŁódźŁódź", "日本語letters", "a×b÷cdef"]
    rows = [(rng.choice([None, 7, rng.randint(0, 10**6)]), " ".join(rng.choices(vocabulary, k=60))) for _ in range(400)]
    rows += [(1, None), (2, ""), (3, "letters" * 5000), (3, "letters " * 30_000)]
    df = spark.createDataFrame([(*row, "x", 3) for row in rows], "doc_id long, text string, word string, n int")
    assert dict(spelling.count_words(df).collect()) == counted(rows)
    whole = {w.lower() for _, text in rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")}
    assert any(w.lower() not in whole for w in counted(rows, least_count=1))  # some words lost a letter
    df.write.parquet(str(tmp_path / "documents.parquet"))
    result = spelling.spelling_variants(spark, str(tmp_path))
    assert sorted(map(tuple, result.collect())) == grouped(counted(rows))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.count_words(empty)).collect() == []
