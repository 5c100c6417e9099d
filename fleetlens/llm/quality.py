"""Quality of texts: a weak-label model teaches a hashed linear scorer.

A few rules of thumb vote on every document: keep, reject, or no opinion.  They overlap, and none is
always right.  Expectation-maximisation over the counts of all vote patterns estimates how often each
rule is right and how likely each pattern is a good text.  Those likelihoods are the labels that a
linear model over hashed character patterns learns from, on a bounded sample; it then scores every
whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm.common import read_table

SAMPLE = 4000  # documents the scorer learns from
WIDTH = 2048  # hashed features

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
SIGNS = b"#$%&*|!@^~=<>{}[]\\_+"

# Letters, digits and white space each count as one character; bytes beyond ASCII as small letters.
CLASS_OF_BYTE = bytes(
    97 if chr(b).islower() or b > 127 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else 32 if b <= 32 else b for b in range(256)
)

MEASURES = "words long, upper double, signs double, repeats double, variety double, stops double, word_length double"


def measures(text: bytes) -> tuple:
    """Words; shares of capitals and signs; words equal to the one before, distinct words and sentence ends per word; word length."""
    words = text.split()
    n = max(1, len(words))
    count = lambda chars: len(text) - len(text.translate(None, chars))
    upper, lower = count(UPPER), count(LOWER)
    return (
        len(words), upper / max(1, upper + lower), count(SIGNS) / max(1, len(text)), sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n, (text.count(b". ") + text.count(b".\n") + text.endswith(b".")) / n, sum(map(len, words)) / n,
    )


def votes() -> dict[str, Column]:
    """The rules: true for keep, false for reject, null for no opinion."""
    several = F.col("words") >= 10
    return {
        "capitals": F.when(several & (F.col("upper") > 0.35), False),
        "signs": F.when(F.col("signs") > 0.02, False),
        "repeats": F.when(several & (F.col("repeats") > 0.2), False),
        "variety": F.when(several & (F.col("variety") < 0.3), False).when(several & (F.col("variety") > 0.5) & (F.col("signs") < 0.02), True),
        "sentences": F.when(several & (F.col("stops") < 0.03), False).when(F.col("stops") > 0.05, True),
        "word_length": F.when(F.col("word_length") > 7.6, False).when(F.col("word_length").between(4, 7), True),
        "plain": F.when((F.col("signs") < 0.02) & (F.col("repeats") < 0.2) & (~several | (F.col("upper") < 0.2)), True),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy of each rule on bad and on good texts, and the chance that a text with each pattern is good.

    ``patterns`` has a row per pattern and a column per rule: 1 keep, -1 reject, 0 no opinion.  Good
    texts are the common case, so a rule that keeps nearly everything says little; each rule has its
    own chances of each opinion on either kind of text.  The search starts from the share of
    rejections among the opinions.
    """
    opinions = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    rejected = (patterns < 0).sum(axis=1)
    good = np.clip(1 - 1.5 * rejected / np.maximum(1, (patterns != 0).sum(axis=1)), 0.05, 0.95)
    for _ in range(steps):
        chances = []
        for kind in (1 - good, good):
            cast = np.einsum("p,prv->rv", counts * kind, opinions) + 0.1
            chances.append(cast / cast.sum(axis=1, keepdims=True))
        prior = np.clip(counts @ good / counts.sum(), 0.05, 0.95)
        odds = np.einsum("prv,rv->p", opinions, np.log(chances[1] / chances[0])) + np.log(prior / (1 - prior))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    right = [chances[0][:, 0] / (chances[0][:, 0] + chances[0][:, 2]), chances[1][:, 2] / (chances[1][:, 0] + chances[1][:, 2])]
    return np.stack(right, axis=1), good


def features(text: bytes, measured: tuple) -> np.ndarray:
    """Hashed shares of three-character patterns, and steps of repetition and variety, as a unit vector."""
    kinds = np.frombuffer(text.translate(CLASS_OF_BYTE), np.uint8).astype(np.uint32)
    patterns = (kinds[:-2] * np.uint32(16_127) + kinds[1:-1] * np.uint32(127) + kinds[2:]) * np.uint32(2_654_435_761) >> np.uint32(32 - 11)
    out = np.sqrt(np.bincount(patterns % WIDTH, minlength=WIDTH) / max(1, len(patterns)))
    for k, share in enumerate((measured[3], measured[4])):
        out[WIDTH - 1 - 16 * k - int(15 * min(1.0, share))] += 0.5
    return out / np.linalg.norm(out)


def fit(rows: np.ndarray, good: np.ndarray, steps: int = 400, ridge: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) of a logistic model for chances ``good``, by accelerated descent."""
    rows = np.hstack((rows, np.ones((len(rows), 1))))
    weights = ahead = np.zeros(rows.shape[1])
    for step in range(steps):
        slope = rows.T @ (1 / (1 + np.exp(-rows @ ahead)) - good) / len(rows) + ridge * ahead
        new = ahead - 2.0 * slope  # the loss bends by at most half for unit vectors and a constant
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def _score(vector: np.ndarray, weights: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-vector @ weights[:-1] - weights[-1])))


def _measured(docs: DataFrame, weights: np.ndarray | None = None, with_features: bool = False) -> DataFrame:
    """Measures of each row, its score under ``weights``, and its features if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, scores, vectors = [], [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode()
                rows.append(measures(data))
                if weights is not None or with_features:
                    vector = features(data, rows[-1])
                    vectors.append(vector.astype("<f4").tobytes() if with_features else None)
                    scores.append(None if weights is None else _score(vector, weights))
            none = [None] * len(rows)
            columns = [pa.array(c, pa.int64() if k == 0 else pa.float64()) for k, c in enumerate(zip(*rows))]
            extra = [pa.array(scores or none, pa.float64()), pa.array(vectors or none, pa.binary())]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, *extra], ["doc_id", *[m.split()[0] for m in MEASURES.split(", ")], "linear", "vector"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {MEASURES}, linear double, vector binary")


def learn_scorer(docs: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, dict[str, list[float]]]:
    """Weights of the scorer, and the estimated accuracy of each rule on bad and on good texts.

    Vote patterns are counted over all documents.  The scorer learns from about ``sample`` of them
    that have words, chosen by the hash of their id; no more than twice as many reach the driver.
    """
    rules = votes()
    cast = [F.coalesce(F.when(v, 1).when(~v, -1), F.lit(0)).alias(k) for k, v in rules.items()]
    counted = _measured(docs).where("words > 0").select(cast).groupBy(*rules).count().collect()  # three votes per rule at most
    if not counted:
        return np.zeros(WIDTH + 1), dict.fromkeys(rules, [0.5, 0.5])
    patterns = np.array([r[:-1] for r in counted])
    accuracy, good = estimate(patterns, np.array([r[-1] for r in counted], float))
    chance = dict(zip(map(tuple, patterns.tolist()), good))

    share = min(1.0, sample / sum(r[-1] for r in counted))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("scorer")), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = _measured(docs.where(chosen), with_features=True).where("words > 0").select("vector", *cast).limit(2 * sample).collect()
    labels = np.array([chance.get(tuple(r[1:]), 0.5) for r in rows])
    vectors = np.array([np.frombuffer(r[0], "<f4") for r in rows], float).reshape(-1, WIDTH)
    return (fit(vectors, labels) if len(rows) else np.zeros(WIDTH + 1)), dict(zip(rules, accuracy.tolist()))


def score_quality(docs: DataFrame, sample: int = SAMPLE, least: float = 0.5) -> DataFrame:
    """Quality of each row of ``docs`` (doc_id, text): its measures, the rules' votes, score and kept.

    A row is kept with a score of ``least`` or more.  Texts without words, null ones too, score 0.
    """
    weights, _ = learn_scorer(docs, sample)
    scored = _measured(docs, weights).withColumn("score", F.when(F.col("words") > 0, F.col("linear")).otherwise(0.0))
    named = [v.alias(f"vote_{k}") for k, v in votes().items()]
    return scored.select("doc_id", *[m.split()[0] for m in MEASURES.split(", ")], *named, "score", (F.col("score") >= least).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, folder, "documents"))


def keep_good_texts(docs: DataFrame, sample: int = SAMPLE, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text the scorer rejects; texts without words go."""
    weights, _ = learn_scorer(docs, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text in batch["text"]:
                data = (text.as_py() or "").encode()
                measured = measures(data)
                kept.append(measured[0] > 0 and _score(features(data, measured), weights) >= least)
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
