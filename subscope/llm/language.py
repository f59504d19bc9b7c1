"""Language identification by a small byte convolutional network.

Texts are lower-cased and cut into windows of a fixed number of bytes. Filters
of several widths slide over each window; the greatest response of each filter
feeds a softmax over the languages. A text's probabilities come from the mean
of its windows' scores, weighted by their letters. Training and application
are numpy; Spark deals the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.texts import cut, raw, texts_of

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"
#: Hashes of documents are taken modulo this.
HASHES = 1 << 30
_bytes = np.arange(256)
_letter = (_bytes >= 0x80) | ((_bytes >= 0x61) & (_bytes <= 0x7A))


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, one a row, and the text of each.

    All but letters and bytes beyond ASCII is blank; a text's last window is
    filled up with blanks, and an empty text has none.
    """
    data, offsets = raw(pc.utf8_lower(column))
    data = np.where(_letter[data], data, 0x20).astype(np.uint8)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    out = np.full(int(counts.sum()) * WINDOW, 0x20, np.uint8)
    first = (np.cumsum(counts) - counts) * WINDOW
    out[np.arange(len(data)) + np.repeat(first - offsets[:-1], sizes)] = data
    return out.reshape(-1, WINDOW), np.repeat(np.arange(len(sizes)), counts)


class ByteNetwork:
    """The network's weights, its training and its use."""

    def __init__(self, languages: list[str | None], size: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.languages = languages
        self.weights = {"bytes": draw(0, 0.5, (256, size)), "out": draw(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), "bias": np.zeros(len(languages))}
        self.weights |= {w: draw(0, 0.3, (w * size, FILTERS)) for w in WIDTHS}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
        """Minimise the cross-entropy of ``y`` (numbers of languages) by Adam, languages drawn evenly."""
        draw = np.random.default_rng(seed)
        share = 1 / np.bincount(y, minlength=len(self.languages)).clip(1)[y]
        share /= share.sum()
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, steps + 1):
            rows = draw.choice(len(y), batch, p=share)
            for k, g in self._gradients(x[rows], y[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.weights[k] -= rate * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict:
        w, rows = self.weights, np.arange(len(x))
        embedded = w["bytes"][x]
        pooled, seen = [], []
        for width in WIDTHS:
            patches = np.lib.stride_tricks.sliding_window_view(embedded, width, 1).transpose(0, 1, 3, 2).reshape(len(x), WINDOW - width + 1, -1)
            responses = patches @ w[width]
            top = responses.argmax(1)
            pooled.append(np.take_along_axis(responses, top[:, None], 1)[:, 0])
            seen.append((top, np.take_along_axis(patches, top[:, :, None], 1)))
        features = np.concatenate(pooled, 1)
        active = np.maximum(features, 0)
        scores = active @ w["out"] + w["bias"]
        error = np.exp(scores - scores.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[rows, y] -= 1
        error /= len(x)
        back = (error @ w["out"].T) * (features > 0)
        grads = {"out": active.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(w["bytes"])}
        for i, (width, (top, patch)) in enumerate(zip(WIDTHS, seen)):
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            grads[width] = np.einsum("bf,bfp->pf", own, patch)
            into = own[:, :, None] * w[width].T
            for k in range(width):
                size = w["bytes"].shape[1]
                np.add.at(grads["bytes"], x[rows[:, None], top + k], into[:, :, k * size : (k + 1) * size])
        return grads

    def tabled(self) -> ByteNetwork:
        """Sum the filters' weights up for each pair of bytes and each single one, for ``scores``."""
        w, size = self.weights, self.weights["bytes"].shape[1]
        self.tables = {}
        for width in WIDTHS:
            single = [(w["bytes"] @ w[width][k * size : (k + 1) * size]).astype(np.float32) for k in range(width)]
            pairs = [(single[k][:, None] + single[k + 1][None]).reshape(1 << 16, FILTERS) for k in range(0, width - 1, 2)]
            self.tables[width] = pairs + single[width - 1 :] * (width % 2)
        return self

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The languages' scores, before softmax, of each window."""
        x = np.ascontiguousarray(x.T)
        pairs = x[:-1].astype(np.uint16) << 8 | x[1:]
        pooled = []
        for width in WIDTHS:
            top = None
            for at in range(WINDOW - width + 1):  # position by position, so that the responses stay in cache
                parts = [t[pairs[at + 2 * k] if len(t) > 256 else x[at + 2 * k]] for k, t in enumerate(self.tables[width])]
                response = parts[0] if len(parts) == 1 else parts[0] + parts[1]
                top = response if top is None else np.maximum(top, response, out=top)
            pooled.append(top)
        return np.maximum(np.concatenate(pooled, 1), 0) @ self.weights["out"] + self.weights["bias"]


def learn(docs: DataFrame, usable: Column, sample: int = 12_000, least: int = 200) -> ByteNetwork:
    """Train on one window from anywhere in each of about ``sample`` documents, or all if fewer.

    Those with a null lang, or a null or empty text, or for which ``usable``
    doesn't hold, are left out. Each language gives about the same share of its
    documents, but ``least`` or more, or all that it has if fewer; which ones
    depends on a hash of doc_id and text, and so does the window's place in the
    whole text. If none is left, the network knows no language.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & (F.col("text") != ""))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork([None])
    share = sample / sum(counts.values())
    parts = {lang: min(1.0, max(share, least / n)) for lang, n in counts.items()}
    bound = F.create_map(*[F.lit(x) for lang, part in parts.items() for x in (lang, int(part * HASHES))])[F.col("lang")]
    places = F.greatest(F.lit(1), F.length("text") - WINDOW + 1)
    place = (F.pmod(F.xxhash64("text", "doc_id"), places) + 1).cast("int")
    rows = (known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(HASHES)) < bound)
            .select("lang", F.substring("text", place, F.lit(WINDOW)).alias("text")).toPandas())
    x, row = windows(pa.array(rows["text"], pa.string()))
    languages = sorted(rows["lang"].unique())
    y = np.searchsorted(languages, rows["lang"].to_numpy())[row]
    full = (x != 0x20).sum(1) > 8
    return ByteNetwork(languages).train(x[full], y[full]) if full.any() else ByteNetwork(languages)


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every whole text.

    A text that is null or has no letter is ``und`` with score 0. If the network
    knows no language, any other text's is null, with score 0 too.
    """
    network.tabled()
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, limit=1 << 20):
            net, n = shared.value, len(batch)
            x, row = windows(batch["text"])
            letters = (x != 0x20).sum(1)
            x, row, letters = x[letters > 0], row[letters > 0], letters[letters > 0]
            total = np.zeros((n, len(net.languages)))
            at = np.flatnonzero(np.diff(row, prepend=-1))
            if len(at):
                total[row[at]] = np.add.reduceat(net.scores(x) * letters[:, None], at) / np.add.reduceat(letters, at)[:, None]
            chance = np.exp(total - total.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            best = chance.argmax(1)
            seen = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(np.where(seen, np.array(net.languages, object)[best], UNDETERMINED), pa.string()),
                "score": np.where(seen & (net.languages != [None]), chance[np.arange(n), best], 0.0)})

    return texts_of(docs).mapInArrow(predicted, "doc_id long, lang_pred string, score double")
