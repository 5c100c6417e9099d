"""Grouping the spelling variants of frequent words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Their
letter counts then differ by at most two, as a squared distance, and the product of two blocks of
letter counts gives the distances of all their pairs at once.  The few close pairs are compared
letter by letter.

A block holds words of one length and one profile.  The profile says how many letters a word has of
each of six classes; words one edit apart have the same profile or neighbouring ones, so only those
blocks are multiplied.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import read_table, settle

# Words of a block at most, about; larger groups are cut into several blocks.
BLOCK_WORDS = 2048

# Words that a task counts before it hands them on.
COUNTED_WORDS = 500_000

# Latin letters by how common they are, dealt to the classes in turn; accented ones follow.
LETTERS = "etaoinshrdlucmfwygpbvkxqjz" + "".join(map(chr, range(0xC0, 0x100)))
CLASSES = "".join("012345543210"[k % 12] for k in range(len(LETTERS)))


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5, flaw_every: int = 199) -> DataFrame:
    """Words of ``docs`` (doc_id, text) with their number of occurrences: ``word``, ``n``.

    A word is a whole run of Latin letters (to U+00FF), with A-Z in lower case.  One in
    ``flaw_every`` pairs of document and word loses a letter, by a checksum of both, as typing
    errors would.  A null text has no words; a null doc_id counts as an empty one.
    """
    # In Latin-1 every letter is one byte, and any character beyond is a question mark.
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in total], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = Counter(run.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in found.items():
                    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), prefix)
                    if check % flaw_every == 0:
                        at = check % len(word)
                        word = word[:at] + word[at + 1 :]
                    total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    words = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where(F.length("word") >= least_letters)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letter_matrix(words: str, length: int) -> np.ndarray:
    """One row of letters per word of a block; letters beyond Latin-1 don't occur."""
    return np.frombuffer(words.encode("latin-1"), np.uint8).reshape(-1, length)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    counts, rows = np.zeros((len(letters), 256), np.float32), np.arange(len(letters))
    for column in letters.T:
        counts[rows, column] += 1
    return counts


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that are one edit apart; words of ``b`` are as long as those of ``a``, or one letter longer."""
    a_counts, b_counts = _letter_counts(a), _letter_counts(b)
    used = a_counts.any(0)
    squares = (a_counts**2).sum(1)[:, None] + (b_counts**2).sum(1)
    i, j = np.nonzero(squares - 2 * a_counts[:, used] @ b_counts[:, used].T <= 2)
    length = a.shape[1]
    same_head = a[i] == b[j, :length]
    if b.shape[1] == length:
        near = same_head.sum(1) == length - 1
    else:
        same_tail = (a[i] == b[j, 1:])[:, ::-1]
        near = np.logical_and.accumulate(same_head, 1).sum(1) + np.logical_and.accumulate(same_tail, 1).sum(1) >= length
    return i[near], j[near]


def _neighbours(profiles: DataFrame) -> DataFrame:
    """Pairs of ``profiles`` that one edit can lead between, each once: ``a``, ``b``, the shorter one first."""
    cuts = profiles.select("profile", F.explode(F.sequence(F.lit(1), F.length("profile"))).alias("at")).select(
        "profile", F.expr("concat(substring(profile, 1, at - 1), substring(profile, at + 1))").alias("cut")
    ).distinct()
    other = cuts.withColumnRenamed("profile", "other")
    replaced = cuts.join(other, "cut").where("profile <= other").select("profile", "other")
    longer = cuts.join(profiles.withColumnRenamed("profile", "shorter"), F.col("cut") == F.col("shorter")).select("shorter", "profile")
    return replaced.union(longer).toDF("a", "b").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n) that has near words: their number ``n_near``, and the most frequent one.

    That is ``near`` with its count ``near_n``; of equally frequent ones it is the first in code-point order.
    """
    digits = F.split(F.translate("word", LETTERS, CLASSES), "")
    words = words.withColumn("profile", F.array_join(F.array_sort(digits), ""))
    sizes = words.groupBy("profile").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts"))
    blocks = settle(
        words.join(sizes, "profile")
        .groupBy("profile", F.expr("pmod(xxhash64(word), parts)").alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("w"))
        .select("profile", "part", F.array_join("w.word", "").alias("words"), F.col("w.n").alias("n"))
    )

    def side(name: str) -> DataFrame:
        return blocks.toDF(name, f"{name}_part", f"{name}_words", f"{name}_n")

    pairs = _neighbours(sizes.select("profile")).join(side("a"), "a").join(side("b"), "b").where("a < b or a_part <= b_part or length(a) < length(b)")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                a, a_part, a_words, b, b_part, b_words = (batch[c][k].as_py() for c in ("a", "a_part", "a_words", "b", "b_part", "b_words"))
                a_n, b_n = (batch[c][k].values.to_numpy() for c in ("a_n", "b_n"))
                i, j = near_pairs(_letter_matrix(a_words, len(a)), _letter_matrix(b_words, len(b)))
                if a == b and a_part == b_part:  # a block with itself holds every pair twice
                    i, j = i[i < j], j[i < j]
                for own, own_words, size, near, near_words, near_size, near_n in (
                    (i, a_words, len(a), j, b_words, len(b), b_n), (j, b_words, len(b), i, a_words, len(a), a_n)
                ):
                    order = np.lexsort((near, -near_n[near], own))
                    own, near = own[order], near[order]
                    first = np.flatnonzero(np.diff(own, prepend=-1))
                    counts = np.diff(first, append=len(own))
                    found += [
                        (own_words[w * size : (w + 1) * size], c, near_words[x * near_size : (x + 1) * near_size], m)
                        for w, c, x, m in zip(own[first].tolist(), counts.tolist(), near[first].tolist(), near_n[near[first]].tolist())
                    ]
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NEAR_TYPES)], ["word", "n_near", "near", "near_n"])

    # Blocks are small but take long to compare, so they are dealt out by number and not by size.
    spread = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = pairs.repartition(spread, "a", "a_part", "b", "b_part").mapInArrow(compare, "word string, n_near long, near string, near_n long")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", "best.near_n")


_NEAR_TYPES = [pa.string(), pa.int64(), pa.string(), pa.int64()]


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """Each of ``words`` (word, n) with its usual ``form``: the most frequent near word, if ``times`` as frequent.

    ``root`` is the last form that a chain of forms leads to, or the word itself.
    """
    words = settle(words)
    usual = F.col("near_n") >= times * F.col("n")
    forms = settle(
        words.join(near_words(words), "word", "left").select(
            "word", F.when(usual, F.col("near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n"),
        )
    )
    # Each step doubles how far a word has followed the forms.
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.toDF("root", "next")
        followed = settle(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = followed.select("word", "root")
        if followed.where("next is not null").isEmpty():
            break
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents, grouped with their misspellings."""
    return spelling_forms(count_words(read_table(spark, folder, "documents")))
