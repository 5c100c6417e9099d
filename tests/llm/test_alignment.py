"""Token alignment against whole-text encoding and plain loops over byte ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlens.llm import alignment, incidence

# Odd texts: strings of special tokens, letters of other scripts, white space of all kinds.
TEXTS = [
    "the cat sat on the mat", "The  cat\n sat, on 'the' mat's edge.\t", None, "", " ", "<|endoftext|> <s> <0x41>", "a ▁ b",
    "naïve café — 12½ kg", "漢字 かな \x1c \x85 x\xa0y", "the cat sat on the mat", "don't DON'T\r\n\r\n  'll", "word " * 30_000,
]
SCHEMA = "doc_id long, text string, block string, a int, n string"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def spelled(token: str) -> bytes:
    """The bytes behind one entry of the byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return bytes(ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in token)


def aligned(text, a, b):
    """Tokens, groups and links of one text, by comparing every byte range's end."""
    if not text:
        return [], [], [], []
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_bytes = [spelled(a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], [], [], []
    a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
    b_at = {end: j for j, end in enumerate(b_ends)}
    links = [(a_ids[i], b_ids[b_at[end]]) for i, end in enumerate(a_ends) if end in b_at]
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        to_i, to_j = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a_ids[i:to_i])) + "|" + ",".join(map(str, b_ids[j:to_j])))
        i, j = to_i, to_j
    return a_ids, b_ids, groups, links


def test_documents_match_plain_loops(spark, vocabularies, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 60)
    monkeypatch.setattr(alignment, "BLOCK_DOCS", 5)
    # Ids repeat and may be null, and some other columns have names that the operator uses.
    rows = [(k % 9 or None, text, "x", 1, "y") for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    a, b = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    found = [aligned(text, a, b) for text in TEXTS]
    counts = Counter(link for *_, links in found for link in links)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    expected = [
        (row[0], len(x), len(y), len(groups), len(links), sum(counts[link] == highest[link[1]] for link in links),
         sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for row, (x, y, groups, links) in zip(rows, found)
    ]
    assert sum(row[4] > 0 for row in expected) >= 8
    result = alignment.document_alignment(spark, str(tmp_path))
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)

    documents = alignment.align_documents(spark.read.parquet(str(tmp_path / "documents.parquet")), *vocabularies).where("place is not null")
    assert Counter(r.groups for r in documents.collect()) == Counter(";".join(groups) for _, _, groups, _ in found)


def test_links_are_the_same_in_short_stretches(vocabularies, monkeypatch):
    a, b = alignment.ByteLevel(vocabularies[0]), alignment.Pieces(vocabularies[1])
    whole = alignment.align_texts(TEXTS, a, b)
    monkeypatch.setattr(alignment, "STRETCH", 5)
    short = alignment.align_texts(TEXTS, a, b)
    assert whole[0] == short[0]
    assert all(map(np.array_equal, whole[1:], short[1:]))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.document_alignment(spark, str(tmp_path)).collect() == []


def test_products_match_loops_over_ranges():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = rng.integers(1, 6, 12), rng.integers(1, 6, 12)
        longer, missing = (b, a) if a.sum() < b.sum() else (a, b)
        missing[-1] += longer.sum() - missing.sum()
        a_ends, b_ends = np.cumsum(a), np.cumsum(b)
        shared = [
            (i, j, min(a_ends[i], b_ends[j]) - max(a_ends[i] - a[i], b_ends[j] - b[j])) for i in range(12) for j in range(12)
        ]
        assert list(zip(*map(np.ndarray.tolist, incidence.overlaps(a, b)))) == [s for s in shared if s[2] > 0]
        a_groups, b_groups, count = incidence.groups_between_cuts(a, b)
        assert count == len(set(a_ends) & set(b_ends))
        together = [(i, j) for i in range(12) for j in range(12) if a_groups[i] == b_groups[j]]
        assert list(zip(*map(np.ndarray.tolist, incidence.shared_groups(a_groups, b_groups, count)))) == together
