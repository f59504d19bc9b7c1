"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Unlabelled documents are mostly harmless, but some are toxic. The risk of
taking them all as harmless is therefore corrected by the share of toxic
documents (the class prior), and is held at zero from below, which keeps the
classifier from fitting single examples (non-negative positive-unlabelled
learning). The classifier is linear over the hashed words that a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.texts import ALPHANUMERIC, Words, cut, sampled, texts_of

BITS = 20


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of each word feature; a row may have one more than once."""
    words = Words(column, ALPHANUMERIC)
    return words.row_of(), (words.hashes >> np.uint64(64 - BITS)).astype(np.int64)


class ToxicityModel:
    """A weight for each hashed word, and a bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, column: pa.Array) -> np.ndarray:
        """The chance that each text is toxic; each of its words counts once."""
        rows, words = features(column)
        telling = self.weights[words] != 0
        pairs = np.unique(rows[telling] << BITS | words[telling])
        total = np.bincount(pairs >> BITS, self.weights[pairs & ((1 << BITS) - 1)], len(column)) + self.bias
        return 1 / (1 + np.exp(-total.clip(-50, 50)))


def tells(inside: np.ndarray, outside: np.ndarray, toxic: int, other: int, least: int = 5, errors: float = 5.0) -> np.ndarray:
    """Which words have a weight, by their numbers of confirmed and of unlabelled examples.

    Those in ``least`` examples or more whose shares of the two differ by
    ``errors`` standard errors; the chance company of rare words would drown them.
    """
    share = (inside + outside) / (toxic + other)
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / other)) + 1e-12
    return (inside + outside >= least) & (np.abs(inside / toxic - outside / other) >= errors * error)


def fit(rows: np.ndarray, words: np.ndarray, positive: np.ndarray, prior: float, steps: int = 250, rate: float = 0.1,
        decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk by Adam.

    ``rows`` and ``words``: one entry for each word of each example;
    ``positive``: by example, whether it is confirmed toxic, else unlabelled.
    Only words that ``tells`` picks have a weight.
    """
    kept, inverse, counts = np.unique(words, return_inverse=True, return_counts=True)
    inside = np.bincount(inverse, positive[rows], len(kept))
    common = tells(inside, counts - inside, positive.sum(), (~positive).sum())
    place = np.cumsum(common) - 1
    rows, words, kept = rows[common[inverse]], place[inverse[common[inverse]]], kept[common]
    n, toxic, other = len(positive), positive.sum(), (~positive).sum()
    x, first, second = np.zeros(len(kept) + 1), 0.0, 0.0
    x[-1] = np.log(prior / (1 - prior))
    for t in range(1, steps + 1):
        g = 1 / (1 + np.exp(-(np.bincount(rows, x[words], n) + x[-1]).clip(-50, 50)))
        # Logistic losses: -log g as toxic, -log(1 - g) as harmless; their slopes are g - 1 and g.
        harmless = -np.log1p(-g.clip(max=1 - 1e-12))
        rest = harmless[~positive].mean() - prior * harmless[positive].mean()
        slope = np.where(positive, prior * (g - 1) / toxic, 0)
        if rest >= 0:
            slope += np.where(positive, -prior * g / toxic, g / other)
        else:  # fitted too closely: step back
            slope = np.where(positive, prior * g / toxic, -g / other)
        down = np.append(np.bincount(words, slope[rows], len(kept)), slope.sum()) + decay * x
        first, second = 0.9 * first + 0.1 * down, 0.999 * second + 0.001 * down**2
        x -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[kept] = x[:-1]
    return ToxicityModel(weights, float(x[-1]))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, toxic: int = 4000, unlabelled: int = 12_000) -> ToxicityModel:
    """Train on about ``toxic`` confirmed and ``unlabelled`` other documents, or all if fewer.

    Only documents for which ``usable`` holds take part, chosen by a hash of
    doc_id, with their whole texts. All words are counted first, so that only
    those with a weight are collected. The prior is the toxic share among the usable labels.
    Null labels say nothing. If there are no toxic or no other documents to
    learn from, every text gets the prior as its score.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("hit"))
    prior = known.agg(F.avg(F.col("hit").cast("int"))).first()[0]
    prior = min(max(prior or 0.0, 1e-6), 0.99)
    keys = sampled(known.where("hit"), toxic).select("doc_id")
    chosen = texts_of(sampled(docs.where(usable), unlabelled)).withColumn("hit", F.lit(False))
    # The keys are about ``toxic`` rows, however many labels there are.
    confirmed = texts_of(docs).join(F.broadcast(keys), "doc_id", "left_semi").withColumn("hit", F.lit(True))

    examples = confirmed.unionByName(chosen)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By word and hit; the last two are the numbers of examples.
        totals = np.zeros((1 << BITS) * 2 + 2, np.int64)
        for batch in cut(batches):
            hit = batch["hit"].to_numpy(zero_copy_only=False).astype(np.int64)
            row, word = features(batch["text"])
            pairs = np.unique(row << BITS | word)
            np.add.at(totals, (pairs & ((1 << BITS) - 1)) * 2 + hit[pairs >> BITS], 1)
            np.add.at(totals, (1 << BITS) * 2 + hit, 1)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": place, "n": totals[place]})

    sums = examples.mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros((1 << BITS) * 2 + 2, np.int64)
    totals[sums["place"].to_numpy()] = sums["n"].to_numpy()
    others, hits = totals[-2:].tolist()
    if not others or not hits:
        return ToxicityModel(np.zeros(1 << BITS), float(np.log(prior / (1 - prior))))
    telling = tells(totals[1:-2:2], totals[:-2:2], hits, others)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            row, word = features(batch["text"])
            pairs = np.unique((row << BITS | word)[telling[word]])
            cuts = np.searchsorted(pairs >> BITS, np.arange(len(batch) + 1))
            words = (pairs & ((1 << BITS) - 1)).astype("<i4")
            yield pa.RecordBatch.from_pydict({"hit": batch["hit"], "words": pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    rows = examples.mapInArrow(words_of, "hit boolean, words binary").toArrow()
    hits = rows["hit"].to_numpy()
    found = [np.frombuffer(x, "<i4").astype(np.int64) for x in rows["words"].to_pylist()]
    return fit(np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found), hits, prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a null or empty one has the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": shared.value.scores(batch["text"])})

    return texts_of(docs).mapInArrow(scored, "doc_id long, score double")
