"""Deduplication operators against brute force, on small tables made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from fleetlens.llm import embeddings, lines as passages
from fleetlens.llm.components import components, local_links
from fleetlens.llm.embeddings import near_vectors
from fleetlens.llm.exact import drop_exact_copies, exact_groups, follow_arrivals, log_arrivals
from fleetlens.llm.lines import drop_repeated_passages
from fleetlens.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_links

DOCS = "doc_id long, text string, source string, n_chars long, digest string, node long, mark long, kept boolean"


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def table(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "s", 1, "x", 7, 7, False) for i, t in texts], DOCS)


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(500)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, repeated, near-repeated and very long texts."""
    base = words(1, 400)
    out = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "ONE\x0btwo"), (7, "one two"), (8, "onetwo "), (9, "é \x85 é")]
    out += [(10 + k, " ".join(base[:k] + ["changed"] + base[k + 1 :])) for k in range(40)]
    out += [(60, " ".join(words(2, 30_000))), (61, "  ".join(words(2, 30_000))), (62, " ".join(words(3, 50))), (63, " ".join(words(3, 50)))]
    return out


def test_components_of_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(1, 300)] + [(7, 3), (3, 3)]
    random.Random(0).shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert got == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_local_links_connect_what_pairs_connect():
    rng = np.random.default_rng(0)
    i, j = rng.integers(0, 200, 150), rng.integers(0, 200, 150)
    member, first = local_links(i, j, 200)
    assert len(member) < 200
    assert smallest_reachable(range(200), zip(member, first)) == smallest_reachable(range(200), zip(i, j))


def plain_fingerprint(text, shingle):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[k : k + shingle]) for k in range(max(1, len(found) - shingle + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, texts):
    marks = {i: plain_fingerprint(t, 3) for i, t in texts if i != 60 and i != 61}
    links = [(a, b) for a in marks for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3]
    expected = {i: (f"{marks[i]:016x}", c) for i, c in smallest_reachable(marks, links).items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert len(got) == len(texts) and got[60][0] == got[61][0]
    assert {i: got[i] for i in marks} == expected
    assert len(set(c for _, c in expected.values())) < len(expected) - 5


def test_fingerprint_of_nothing_is_zero():
    assert fingerprint(None, 3) == fingerprint("", 3) == fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("most_per_key", [2, 5, 2048])
def test_crowded_keys_lose_no_link(spark, most_per_key):
    """Fingerprints in a dense cloud, with keys cut again at several sizes."""
    rng = random.Random(4)
    marks = {0, (1 << 64) - 1}
    for center in (rng.getrandbits(64) for _ in range(3)):
        mark = center
        for _ in range(80):
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                mark ^= 1 << bit
            marks.add(mark)
            mark = center if rng.random() < 0.5 else mark
    rows = [(m - (1 << 64) if m >> 63 else m, n) for n, m in enumerate(sorted(marks))]
    links = [(a, b) for m, a in rows for k, b in rows if ((m ^ k) & (1 << 64) - 1).bit_count() <= 3]
    found = near_links(spark.createDataFrame(rows, "mark long, node long"), 3, most_per_key).collect()
    nodes = range(len(rows))
    assert smallest_reachable(nodes, [(r.a, r.b) for r in found]) == smallest_reachable(nodes, links)


def test_one_of_each_near_group_stays_with_all_columns(spark, texts):
    docs = table(spark, texts)
    kept = keep_one_of_each(docs)
    groups = {r.component_id for r in near_duplicates(docs).collect()}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def exact_expected(texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", t or ""), []).append((-len(t or ""), i))
    return {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(b.encode()).hexdigest()) for b, g in groups.items() for _, i in g
    }


def test_exact_groups_match_brute_force(spark, texts):
    got = {r.doc_id: tuple(r)[1:] for r in exact_groups(table(spark, texts)).collect()}
    assert got == exact_expected(texts)


def test_equal_digests_of_different_texts_are_kept_apart(spark, texts):
    """With a digest of one hexadecimal digit nearly all texts collide; full bytes decide."""
    from pyspark.sql import functions as F

    weak = lambda value: F.substring(F.sha2(value, 256), 1, 1).cast("binary")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_groups(table(spark, texts), weak).collect()}
    assert got == {i: x[:3] for i, x in exact_expected(texts).items()}


def test_state_goes_on_over_runs(spark, tmp_path):
    log, state = str(tmp_path / "log"), str(tmp_path / "state")
    log_arrivals(table(spark, [(5, "a b"), (6, "c")]), log)
    first = {r.keep_id: r.seen for r in follow_arrivals(spark, log, state).collect()}
    log_arrivals(table(spark, [(3, "a b"), (9, "a  b"), (8, "d")]), log)
    then = {r.keep_id: r.seen for r in follow_arrivals(spark, log, state).collect()}
    assert (first, then) == ({5: 1, 6: 1}, {9: 3, 6: 1, 8: 1})


def test_exact_copies_go_and_columns_stay(spark, texts):
    docs = table(spark, texts)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, x in exact_expected(texts).items() if x[2])


def test_rows_that_share_an_id_are_told_apart(spark):
    """Repeated rows, different texts under one id, and several rows without an id."""
    a, b, c, d = (" ".join(words(seed, 60)) for seed in (21, 22, 23, 24))
    docs = table(spark, [(5, a), (5, a), (5, b), (6, b), (7, c), (7, d), (None, c + " more"), (None, "one"), (None, "two"), (None, "two")])
    groups = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_groups(docs).collect())
    assert groups == sorted([
        (5, 5, 2, True), (5, 5, 2, False), (5, 5, 2, True), (6, 5, 2, False), (7, 7, 1, True), (7, 7, 1, True),
        (0, 0, 1, True), (0, 0, 1, True), (0, 0, 2, True), (0, 0, 2, False),
    ])
    kept = sorted(r.text for r in drop_exact_copies(docs).collect())
    assert kept == sorted([a, b, c, d, c + " more", "one", "two"])
    assert sorted(r.text for r in keep_one_of_each(docs.where("text not like '% more'")).collect()) == sorted([a, b, c, d, "one", "two"])


def test_groups_that_share_an_id_stay_apart(spark):
    a, b = (" ".join(words(seed, 60)) for seed in (21, 22))
    docs = table(spark, [(5, a), (5, b), (3, a.upper()), (9, b.upper())])
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (9, 5)]
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [3, 5]


def lines_expected(texts, least_words, window=3):
    seen, out = set(), {}
    for i, t in sorted(texts, key=lambda x: x[0]):
        lines = [] if t is None else t.split("\n")
        gone = set()
        for k in range(len(lines) - window + 1):
            key = tuple(x.strip(" ") for x in lines[k : k + window])
            if len(re.findall(r"\w+", " ".join(key))) < least_words:
                continue
            if key in seen:
                gone |= set(range(k, k + window))
            seen.add(key)
        out[i] = (t if t is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(lines), len(gone))
    return out


@pytest.mark.parametrize("least_words", [0, 6])
def test_repeated_passages_match_brute_force(spark, least_words):
    rng = random.Random(5)
    passage = ["it begins", " then more", "and more ", "it ends"]
    texts = [(1, None), (2, ""), (3, "one\ntwo"), (4, "one\ntwo"), (5, "\n".join(["same"] * 9))]
    for i in range(10, 60):
        lines = [f"line {rng.randrange(12)}" for _ in range(rng.randrange(12))]
        at = rng.randrange(len(lines) + 1)
        texts.append((i, "\n".join(lines[:at] + passage * rng.randrange(3) + lines[at:])))
    got = drop_repeated_passages(table(spark, texts), least_words=least_words)
    assert got.columns[:8] == table(spark, texts).columns
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got.collect()} == lines_expected(texts, least_words)


def test_passages_that_occur_once_are_stored_by_text_only(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(passages, "settle", lambda df: stored.append(df.checkpoint()) or stored[-1])
    own = lambda i: "".join(f"text {i} says in line {k} what no other says\n" for k in range(20))
    shared = "all three begin like this word for word\nand go on like this for a while\nand end like this at last\n"
    docs = table(spark, [(i, shared + own(i)) for i in range(3)])
    spans = {r.doc_id: [tuple(x) for x in r.spans] for r in passages.repeated_spans(docs).collect()}
    assert spans == {1: [(0, 3)], 2: [(0, 3)]} and [df.count() for df in stored] == [3, 3]


def test_passages_that_start_within_a_line_go(spark):
    passage = "the harbour was closed for the winter, the boats lay on the shingle. Nobody had painted them since the war, and the ropes had gone green."
    docs = table(spark, [
        (1, f"A first text has it here: {passage} Then it goes on."),
        (2, f"Another one begins in its own way. {passage}\nA new line follows."),
        (3, f"This text ends with the passage, which is all: {passage}"),
        (4, "Red, white, and blue, red, white, and blue, red, white, and blue."),
        (4, f"Another text under the same id. {passage} It goes on too."),
    ])
    got = sorted((r.doc_id, r.text) for r in drop_repeated_passages(docs).collect())
    assert got == [
        (1, f"A first text has it here: {passage} Then it goes on."),
        (2, "Another one begins in its own way.\nA new line follows."),
        (3, "This text ends with the passage, which is all:"),
        (4, "Another text under the same id. It goes on too."),
        (4, "Red, white, and blue, red, white, and blue, red, white, and blue."),
    ]


def test_braces_and_blank_lines_stay(spark):
    """Lines that many texts share by nature are no passage; null ids and a very long text are no obstacle."""
    code = "def {0}(y) {{\n  while (y) {{\n    b();\n    }}\n  }}\n}}\n\n\n\n{0} text"
    long = " ".join(w + "," * (k % 5 == 4) for k, w in enumerate(words(31, 80_000)))
    texts = [(1, code.format("f")), (2, code.format("g")), (None, code.format("h")), (None, None), (3, long), (4, "Before it. " + long), (5, None)]
    got = [(r.doc_id, r.text) for r in drop_repeated_passages(table(spark, texts)).collect()]
    kept = [x for x in texts if x[0] != 4]
    assert sorted(map(str, (x for x in got if x[0] != 4))) == sorted(map(str, kept))
    assert len(dict(got)[4]) < 60


def test_one_word_over_and_over_goes(spark):
    """Text without any clause is cut by its words."""
    docs = table(spark, [(1, "Heti " * 500 + "end"), (2, "Heti " * 300 + "other end"), (3, "Zu. " * 400)])
    got = {r.doc_id: len(r.text) for r in drop_repeated_passages(docs).collect()}
    assert got[1] < 400 and got[2] < 120 and got[3] < 400


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((40, 16))
    rows = [(int(i), (centers[i % 40] * (1 + i % 3) + 0.05 * rng.standard_normal(16)).tolist()) for i in range(400)]
    rows += [(400 + k, rows[0][1]) for k in range(5)]
    sound = dict(rows)
    odd = [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] + [1.0] * 15), (504, [None] + [1.0] * 15), (505, [float("inf")] * 16), (506, [1.0, 2.0])]
    ids = list(sound)
    unit = np.array([sound[i] for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    component = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    expected = {i: (int(near[k].sum()), component[i], component[i] == i) for k, i in enumerate(ids)} | {i: (0, i, True) for i, _ in odd}
    got = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), window=64)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == expected


def test_vectors_without_an_id_or_under_a_shared_one(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    near_a, near_b = [1.0, 0.1, 0.0], [0.0, 1.0, 0.1]
    rows = [(7, a), (7, b), (3, near_a), (9, near_b), (None, near_a), (None, c), (None, None), (9, near_b)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (7, 2, 3, False), (7, 2, 7, True), (3, 2, 3, True), (9, 2, 7, False), (None, 2, 3, False), (None, 0, None, True), (None, 0, None, True), (9, 2, 7, False),
    ]))


def test_links_of_a_component_of_many_blocks(spark, monkeypatch):
    """Small blocks, so that one component is counted in many pairs of them, and in many steps."""
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    monkeypatch.setattr(embeddings, "LARGEST_BLOCK", 40)
    turns = np.linspace(0, np.pi, 900)
    rows = [(i, [float(np.cos(x)), float(np.sin(x))]) for i, x in enumerate(turns)]
    unit = np.array([v for _, v in rows])
    expected = {i: (int(n) - 1, 0) for i, n in enumerate((unit @ unit.T >= 0.95).sum(axis=1))}
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), window=64)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == expected


def test_pairs_in_a_crowded_cone_are_found(spark):
    """Pairs at a cosine of about 0.96 among vectors that all point much the same way."""
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    rows = unit(2 * unit(rng.standard_normal(64)) + unit(rng.standard_normal((4000, 64))))
    twins = unit(rows[:400] + 0.29 * unit(rng.standard_normal((400, 64))))
    table = [(i, x.tolist()) for i, x in enumerate(np.concatenate((rows, twins)))]
    got = {r.vec_id: r.component_id for r in near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>"), window=64).collect()}
    pairs = [i for i in range(400) if rows[i] @ twins[i] >= 0.95]
    assert len(pairs) > 300
    assert sum(got[i] == got[4000 + i] for i in pairs) >= 0.99 * len(pairs)


def test_empty_tables(spark):
    empty = table(spark, [])
    for job in (near_duplicates, exact_groups, drop_repeated_passages, keep_one_of_each, drop_exact_copies):
        assert job(empty).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
