"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of 256 bytes, the largest response
of each filter goes into a softmax over the languages. The network is trained in
NumPy on a bounded sample of labelled text and then reads every window of every
text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.llm.batches import add_from_text

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12


@dataclass
class Network:
    """Byte tables per width (width x 256 x filters), their biases, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offsets: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter, and where it is."""
        top, at = [], []
        for table, bias in zip(self.tables, self.biases):
            length = windows.shape[1] - len(table) + 1
            out = table[0][windows[:, :length]]
            for k in range(1, len(table)):
                out += table[k][windows[:, k:k + length]]
            at.append(out.argmax(axis=1))
            top.append(np.take_along_axis(out, at[-1][:, None], axis=1)[:, 0] + bias)
        return np.maximum(np.concatenate(top, axis=1), 0), at

    def log_scores(self, windows: np.ndarray) -> np.ndarray:
        z = self.pooled(windows)[0] @ self.weights + self.offsets
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of ``WINDOW`` bytes, the last one of each filled with zeros, and the rows per text."""
    rows = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    return np.frombuffer(b"".join(t.ljust(r * WINDOW, b"\0") for t, r in zip(texts, rows.tolist())), np.uint8).reshape(-1, WINDOW), rows


def train(texts: list[str], labels: list[str], epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 1) -> Network:
    """Fits the network to labelled windows with Adam steps on cross-entropy, languages weighted alike."""
    languages = sorted(set(labels))
    windows = to_windows([t.encode()[:WINDOW] for t in texts])[0]
    target = np.searchsorted(languages, labels)
    share = (len(target) / len(languages) / np.bincount(target, minlength=len(languages)))[target]
    rng = np.random.default_rng(seed)
    net = Network(
        languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    )
    params = [*net.tables, *net.biases, net.weights, net.offsets]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x, n = windows[rows], len(rows)
            hidden, at = net.pooled(x)
            z = hidden @ net.weights + net.offsets
            error = np.exp(z - z.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(n), target[rows]] -= 1
            error *= share[rows][:, None] / n
            back = (error @ net.weights.T) * (hidden > 0)
            slopes = [np.zeros_like(t) for t in net.tables]
            for i, (slope, places) in enumerate(zip(slopes, at)):
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(slope)):
                    np.add.at(slope[k], (x[np.arange(n)[:, None], places + k], np.arange(FILTERS)), part)
            sums = back.sum(axis=0)
            slopes += [sums[i * FILTERS:(i + 1) * FILTERS] for i in range(len(WIDTHS))]
            slopes += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def learn_languages(
    docs: DataFrame, per_language: int = 500, windows: int = 6, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "lang", seed: int = 1,
) -> Network | None:
    """Trains on about ``per_language`` documents of each label, ``windows`` places of each; None without labels.

    This sample is all that reaches the driver. Documents are drawn by a hash of
    their id, so reruns train the same network.
    """
    labelled = docs.filter(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in docs.filter(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
    if not counts:
        return None
    chance = F.lit(0.0)
    for label, n in sorted(counts.items()):
        chance = F.when(F.col(label_col) == label, per_language / n).otherwise(chance)
    draw = lambda *key: F.pmod(F.xxhash64(id_col, F.lit(seed), *key), F.lit(1 << 20)) / (1 << 20)
    room = F.greatest(F.length(text_col) - WINDOW, F.lit(0))
    place = lambda i: F.substring(text_col, F.floor(draw(i) * room).cast("int") + 1, F.lit(WINDOW))
    sample = labelled.filter(draw() < chance).select(
        label_col, F.explode(F.transform(F.sequence(F.lit(1), F.lit(windows)), place)).alias("part"), F.xxhash64(id_col).alias("h"))
    rows = sorted((r["h"], r["part"], r[label_col]) for r in sample.collect())
    return train([r[1] for r in rows], [r[2] for r in rows]) if rows else None


def identify_language(docs: DataFrame, net: Network | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the mean probability over all windows of the whole text.

    Null texts, texts without a letter, and all texts if nothing was learned
    give ``und`` with score 0. Columns of these names are replaced.
    """
    def predict(column: pa.Array) -> list:
        texts = column.fill_null("").to_pylist()
        known = [i for i, t in enumerate(texts) if net and any(map(str.isalpha, t))]
        languages, scores = ["und"] * len(texts), [0.0] * len(texts)
        if known:
            windows, rows = to_windows([texts[i].encode() for i in known])
            logs = np.concatenate([net.log_scores(windows[at:at + 64]) for at in range(0, len(windows), 64)])
            mean = np.add.reduceat(np.exp(logs), np.concatenate([[0], np.cumsum(rows)[:-1]])) / rows[:, None]
            for i, best, score in zip(known, mean.argmax(axis=1).tolist(), mean.max(axis=1).tolist()):
                languages[i], scores[i] = net.languages[best], min(score, 1.0)
        return [languages, scores]

    added = {"lang_pred": ("string", pa.string()), "score": ("double", pa.float64())}
    return add_from_text(docs, lambda: predict, added, text_col, keep)


def held_out(id_col: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(4)) == 2
