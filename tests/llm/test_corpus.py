"""Scoring, mixing, licenses, shards and tokens, against plain versions and round trips."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm.licenses import ANCHORS, NAMES, WORDINGS, scan_licenses
from fleetlens.llm.mixing import mix_documents, mix_sources
from fleetlens.llm.packing import fill_sequences, fullest, pack_documents
from fleetlens.llm.quality import keep_good_texts, score_quality
from fleetlens.llm.shard_tree import place_on_shards
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.tokens import TextEncoder, default_tokenizer
from fleetlens.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, source string, size long, part int, block long, words string, n long"


def table(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, s, 1, 1, 1, "w", 1) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "Word " * (1 + i * i % 97), f"s{i % 5}" if i % 5 else None) for i in range(300)]
    rows += [(300, None, "s1"), (301, "", None), (302, "É <|endoftext|> isn't it? " * 4000, "alone"), (303, "", "empty")]
    return table(spark, rows)


def test_mix_meets_targets_and_repeats(docs):
    got = mix_sources(docs).toPandas().sort_values("doc_id").reset_index(drop=True)
    again = mix_sources(docs.repartition(3)).toPandas().sort_values("doc_id").reset_index(drop=True)
    assert got.equals(again) and len(got) == 304
    texts = {r.doc_id: r for r in docs.collect()}
    assert all(len((texts[i].text or "").split()) == n for i, n in zip(got.doc_id, got["size"]))
    assert (got.taken <= 2 * got["size"]).all() and (got.taken % got["size"].clip(1) == 0).all()
    got["source"] = [texts[i].source for i in got.doc_id]
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), largest=("size", "max"))
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by.target <= 2 * by["size"] + 1e-6).all() and ((by.taken - by.target).abs() <= by.largest).all()
    open_ones = by.target < 2 * by["size"] - 1e-6
    weights = dict(zip(sorted(by.index.dropna()), (3, 1, 2) * 3)) | {None: (3, 1, 2)[len(by.index.dropna()) % 3]}
    levels = [t / weights[None if s != s else s] for s, t in by.target[open_ones].items()]
    assert levels == pytest.approx([levels[0]] * len(levels))


def test_mixed_documents_are_whole_rows(docs):
    mixed, copies = mix_documents(docs), {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})


def test_license_texts_without_a_title(spark):
    """Openings of well-known license texts, with line breaks and marks as they come in files."""
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above",
        "boost": "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation covered by",
        "cc0": "To the extent possible under law, Some Invented Author has waived all copyright and related or neighboring rights to this work.",
        "": "The software was late, and permission to use the hall was never granted. Copyright is a difficult matter.",
    }
    got = {r.doc_id: (r.labels, r.base_labels, r.score) for r in scan_licenses(table(spark, [(i, t, "s") for i, t in enumerate(texts.values())])).collect()}
    assert got == {i: (label, "", 1.0 if label else 0.0) for i, label in enumerate(texts)}


def test_each_license_sentence_matches_plain_search(spark):
    rules = [line.split(" | ") for line in WORDINGS.strip().splitlines()]
    sentences = [wording.replace("NAMES", "some invented holder") for _, _, wording in rules]
    for (_, keyword, _), sentence in zip(rules, sentences):
        assert keyword in sentence and any(anchor in sentence for anchor in ANCHORS)
    found = [{label for label, _, wording in rules if re.search(rf"(?<![^ ]){wording.replace('NAMES', NAMES)}(?![^ ])", s)} for s in sentences]
    rows = scan_licenses(table(spark, [(i, f"Before. {s.upper()}; after", "s") for i, s in enumerate(sentences)])).collect()
    for r in rows:
        assert found[r.doc_id] == {rules[r.doc_id][0]}
        assert found[r.doc_id] == set(r.labels.split(","))
        assert [(n.start, n.end) for n in r.notices if n.sure == 1.0] == [(1, 1 + len(sentences[r.doc_id].split()))]


def test_license_places_match_plain_search(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    texts = [
        None, "", "...", "nothing here", "The MIT License. mit-license; MIT\nLICENSE", "CC BY-NC 4.0 and cc  by", "submit license, mit licenses",
        "Licensed under the GNU General Public License, version 3 or later. GNU general public license", "mit éapache license apache\x00License",
        "word " * 50_000 + "Apache License, Version 2.0 " * 2000, "SPDX-License-Identifier: BSD-3-Clause license", "released to the public domain",
    ]
    rows = scan_licenses(table(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(4, texts[4], "s")])).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        found = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in found]
        expected = (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    by_id = {r.doc_id: r for r in rows}
    gpl = by_id[7].notices
    assert [(n.start, n.end, n.label) for n in gpl] == [(0, 11, "gpl"), (11, 15, "gpl")]  # the name inside the grant is suppressed
    assert by_id[10].labels == "bsd" and by_id[11].labels == "public-domain" and by_id[5].labels == "cc-by,cc-by-nc"


def test_shards_move_only_into_the_new_one(docs):
    got = place_on_shards(docs, 40).toPandas()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert len(got) == len(texts)
    assert all((len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) == (r.size, r.text_crc32) for r in got.itertuples())
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard").slot)
    assert set(got.grown_shard[got.shard != got.grown_shard]) <= {40}


def test_shards_are_even_and_changes_stay_in_their_subtree(spark):
    from pyspark.sql import functions as F

    from fleetlens.llm.shard_tree import shard_of

    rows = spark.range(40_000).select(shard_of(F.col("id"), 27).alias("a"), shard_of(F.col("id"), 28).alias("b")).toPandas()
    counts = rows.a.value_counts()
    assert len(counts) == 27 and counts.min() > 1200 and counts.max() < 1800
    assert set(rows.b[rows.a != rows.b]) <= set(range(20, 28))  # the region that grew


def test_wavelet_matrix_answers_as_the_list_does():
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint32)
    matrix = WaveletMatrix.build(ids, 9)
    assert (matrix.tokens() == ids).all()
    for place in (0, 7, 8, 511, 512, 4999):
        assert matrix.token(place) == ids[place]
    for token in (0, 5, 299):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 100, 3001) == ((places >= 100) & (places < 3001)).sum()
        assert [matrix.place_of(token, n) for n in range(len(places))] == places.tolist()
    assert matrix.count(311) == 0 and len(WaveletMatrix.build(ids[:0], 9).tokens()) == 0
    with pytest.raises(IndexError):
        matrix.place_of(311, 0)
    with pytest.raises(ValueError):
        WaveletMatrix.build(ids, 8)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name, sf001, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, tokenizer = TextEncoder(path), Tokenizer.from_file(path)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(60).collect()]
    texts += ["", "A <|endoftext|> b", "<|ENDOFTEXT|>x", "I'Ll ab\x1cc ...,.", "a.,b é, É. A.%%% b'. c.' x.'s", "é É. ßaß ŉa ǅ", "１２ 12 x2y."]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_token_files_round_trip(spark, docs, ids, tmp_path):
    write_token_files(docs, str(tmp_path / "tokens"), default_tokenizer(), shard_tokens=3000)
    got, start = {r.doc_id: tuple(r)[1:] for r in read_token_files(spark, str(tmp_path / "tokens")).collect()}, 0
    for i in sorted(ids):
        own = np.array([*ids[i], 2], "<u4")
        assert got[i] == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_fullest_combination_matches_all_subsets():
    left = {3: 2, 5: 1, 7: 3, 11: 1}
    items = [k for k, n in left.items() for _ in range(n)]
    sums = {sum(x for k, x in enumerate(items) if m >> k & 1) for m in range(1 << len(items))}
    for room in range(45):
        chosen = fullest(room, left)
        assert sum(chosen) == max(s for s in sums if s <= room) and not Counter(chosen) - Counter(left)


def test_packing_fills_sequences_without_gaps(docs, ids):
    got = pack_documents(docs, default_tokenizer(), 256).toPandas()
    for r in got.itertuples():
        own = np.array([*ids[r.doc_id], 0], "<u4")[r.start : r.start + 256]
        assert (r.start, r.length, r.ids_crc32) == (256 * r.piece, len(own), zlib.crc32(own.tobytes()))
    assert got.length.sum() == sum(len(x) + 1 for x in ids.values())
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 256
    assert got.sequence_id.nunique() <= 1.02 * got.length.sum() / 256 + 1
    assert sum(t * sum(x) for t, x in fill_sequences({5: 1000, 7: 10**9}, 20)) == 5000 + 7 * 10**9


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id").toPandas()
    right = scored.kept == (scored.quality == 1)
    assert right.mean() > 0.98 and right[scored.quality == 1].mean() > 0.99 and right[scored.quality == 0].mean() > 0.9


def test_good_texts_keep_their_columns(spark, docs):
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns and not {300, 301, 303} & {r.doc_id for r in kept.collect()}


def test_empty_tables(spark, tmp_path):
    empty = table(spark, [])
    for job in (mix_sources, mix_documents, scan_licenses, score_quality, keep_good_texts, lambda d: place_on_shards(d, 3), lambda d: pack_documents(d, default_tokenizer())):
        assert job(empty).count() == 0
    write_token_files(empty, str(tmp_path / "none"), default_tokenizer())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
