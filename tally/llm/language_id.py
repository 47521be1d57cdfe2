"""Language identification by a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over them, each filter's
strongest response in a window of fixed length is kept, and a softmax turns
these into language probabilities. A text is cut into such windows from its
first byte to its last, and their probabilities are averaged by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 192
WIDTHS = (2, 3, 4)
EMBEDDING, FILTERS = 8, 24
# Windows of labelled text that the network is fitted on, one per document.
# So many times a language's share pass the first choice, as copies and texts without letters fall out after it.
_MARGIN = 8
TRAINING_WINDOWS = 12_000
UNKNOWN = "und"
_WINDOWS_AT_ONCE = 256


@dataclass
class ByteNetwork:
    """The weights: byte embedding, a bank of filters per width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        def some(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        n = FILTERS * len(WIDTHS)
        return cls(languages, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                   [some(w * EMBEDDING, FILTERS) for w in WIDTHS], [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   some(n, len(languages)), np.zeros(len(languages), np.float32))

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Probabilities, pooled responses, and where each response was strongest."""
        embedded = self.embedding[windows]
        pooled, places = [], []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases):
            n, length = len(windows), windows.shape[1] - width + 1
            step = embedded.strides
            patches = np.lib.stride_tricks.as_strided(
                embedded, (n, length, width * EMBEDDING), (step[0], step[1], step[2])).reshape(n * length, -1)
            response = (patches @ weights).reshape(n, length, FILTERS)
            pooled.append(response.max(1) + bias)
            places.append((response, patches))
        hidden = np.maximum(np.concatenate(pooled, 1), 0)
        scores = hidden @ self.output + self.offset
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True), hidden, places

    def gradients(self, windows: np.ndarray, answers: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of :meth:`weights`."""
        odds, hidden, places = self.forward(windows)
        n = len(windows)
        odds[np.arange(n), answers] -= 1
        error = odds / n
        back = (error @ self.output.T) * (hidden > 0)
        embedding, filters, biases = np.zeros_like(self.embedding), [], []
        for k, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            response, patches = places[k]
            at = response.argmax(1)
            strongest = patches.reshape(n, response.shape[1], -1)[np.arange(n)[:, None], at]
            filters.append(np.einsum("nfd,nf->df", strongest, part))
            biases.append(part.sum(0))
            into = (part[:, :, None] * weights.T).reshape(n, FILTERS, width, EMBEDDING)
            for j in range(width):
                np.add.at(embedding, windows[np.arange(n)[:, None], at + j], into[:, :, j])
        return [embedding, *filters, *biases, hidden.T @ error, error.sum(0)]

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.output, self.offset]


def as_windows(text: bytes) -> np.ndarray:
    """The bytes of ``text`` in rows of equal length, the last one filled with zeros."""
    rows = np.zeros((max(1, -(-len(text) // WINDOW)), WINDOW), np.uint8)
    rows.reshape(-1)[:len(text)] = np.frombuffer(text, np.uint8)
    return rows


def train(texts: list[str], languages: list[str], seed: int = 0, epochs: int = 6) -> ByteNetwork:
    """Fits a network on one window per text (Adam, small batches)."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    answers = np.array([names.index(x) for x in languages])
    windows = np.concatenate([as_windows(t.encode())[:1] for t in texts])
    net = ByteNetwork.untrained(names, rng)
    mean, square, step = [np.zeros_like(w) for w in net.weights()], [np.zeros_like(w) for w in net.weights()], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 64):
            batch, step = order[start:start + 64], step + 1
            for w, g, m, s in zip(net.weights(), net.gradients(windows[batch], answers[batch]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.004 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> ByteNetwork | None:
    """A network for the languages in ``labelled``; None without labelled text.

    Each distinct text offers one window from anywhere in it. The languages share
    ``TRAINING_WINDOWS`` equally, and those with the smallest hashes are used. Rows
    with larger hashes than that takes are left out where they are read, so what is
    gathered does not grow with the table."""
    text = F.col(text_col)
    pick = F.xxhash64(F.lit(seed), text)
    start = F.pmod(pick, F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1
    rows = (labelled.where(text.isNotNull() & F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
            .select(F.substring(text, start, F.lit(WINDOW)).alias("part"), F.col(lang_col).alias("lang"), pick.alias("pick")))
    counts = labelled.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n"))
    share = max(1, TRAINING_WINDOWS // max(1, counts.count()))
    few = F.pmod("pick", F.lit(1 << 32)) < F.lit(_MARGIN * share * float(1 << 32)) / F.col("n")
    smallest = Window.partitionBy("lang").orderBy("pick", "part")
    found = (rows.join(counts, "lang").where(few).dropDuplicates(["lang", "pick"])
             .withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= share)
             .orderBy("pick", "part", "lang").limit(TRAINING_WINDOWS).collect())
    return train([r["part"] for r in found], [r["lang"] for r in found], seed) if found else None


def identify(docs: DataFrame, net: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` of every row, from its whole text.

    ``score`` is the mean probability of the language. Null texts, texts
    without a letter, and all texts if there is no network get ``und`` and 0.
    """

    def guess(texts: list[str | None]) -> Iterator[tuple[str, float]]:
        windows, owners, sizes = [], [], []
        for i, text in enumerate(texts):
            if net and text and any(map(str.isalpha, text)):
                raw = text.encode()
                rows = as_windows(raw)
                windows.append(rows)
                owners.append(np.full(len(rows), i))
                sizes.append(np.minimum(WINDOW, len(raw) - WINDOW * np.arange(len(rows))))
        if windows:
            rows, size, odds = np.concatenate(windows), np.concatenate(sizes), np.zeros((len(texts), len(net.languages)))
            found = np.concatenate([net.forward(rows[i:i + _WINDOWS_AT_ONCE])[0]
                                    for i in range(0, len(rows), _WINDOWS_AT_ONCE)])
            np.add.at(odds, np.concatenate(owners), found * size[:, None])
        for i in range(len(texts)):
            total = odds[i].sum() if windows else 0
            yield (net.languages[odds[i].argmax()], min(1.0, odds[i].max() / total)) if total else (UNKNOWN, 0.0)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                names, scores = zip(*guess(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [id_col, "lang_pred", "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(per_batch, f"`{id_col}` {dict(rows.dtypes)[id_col]}, lang_pred string, score double")
