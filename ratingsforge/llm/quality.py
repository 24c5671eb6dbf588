"""Score the quality of texts with a small convolutional network over bytes.

Each byte becomes a short vector, and learned filters run over every place of
the text. Their strongest responses are taken per chunk; chunks overlap by a
filter's width less one, so that every place counts once. Each chunk gives a
logit, and the mean over all chunks gives the text's probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, BYTE_SIZE, FILTERS, CHUNK = 6, 6, 32, 384
BLOCK = 64 * CHUNK  # places scored at once, which bounds memory for long texts


@dataclass
class Network:
    """Weights: ``embed`` per byte value, ``filters`` and ``bias`` of the
    convolution, ``out`` and ``offset`` of a chunk's logit."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.out, self.offset]

    def score(self, text: str | None) -> float:
        """The probability that the text is of good quality."""
        data = text_bytes(text)
        places = len(data) - WIDTH + 1
        total = 0.0
        for at in range(0, places, BLOCK):
            seen = self.embed[data[at : min(at + BLOCK, places) + WIDTH - 1]]
            windows = np.lib.stride_tricks.sliding_window_view(seen.ravel(), WIDTH * BYTE_SIZE)[::BYTE_SIZE]
            found = np.ascontiguousarray(windows) @ self.filters
            best = np.maximum.reduceat(found, np.arange(0, len(found), CHUNK), axis=0)
            total += float((np.maximum(best + self.bias, 0) @ self.out + self.offset[0]).sum())
        return float(1 / (1 + np.exp(-np.clip(total / -(-places // CHUNK), -30, 30))))


def text_bytes(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes; texts shorter than a filter are filled with zeros."""
    data = (text or "").encode("utf-8", "replace")
    return np.frombuffer(data.ljust(WIDTH, b"\0"), dtype=np.uint8)


def training_chunks(text: str | None, most: int) -> list[bytes]:
    """Chunks from all over a text: half overlapping ones that cover it, or ``most`` of
    them at even distances."""
    data, span = text_bytes(text).tobytes(), CHUNK + WIDTH - 1
    last = max(0, len(data) - span)
    starts = np.linspace(0, last, min(most, 1 + -(-2 * last // span))).astype(int)
    return [data[at : at + span] for at in dict.fromkeys(starts.tolist())]


def train(texts: list[list[bytes]], labels: list[int], steps: int = 900, batch: int = 96, seed: int = 7) -> Network:
    """Fit a network to the chunks of texts labelled 0 or 1 by Adam on random chunks.

    Only the strongest place of each filter in a chunk carries a gradient. With no
    texts the network gives 0.5 for every text.
    """
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = Network(
        rng.standard_normal((256, BYTE_SIZE)).astype(np.float32), normal(WIDTH * BYTE_SIZE, FILTERS),
        np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), np.zeros(1, np.float32),
    )
    if not texts:
        return net
    data, truth = [[np.frombuffer(c, np.uint8) for c in t] for t in texts], np.asarray(labels, np.float32)
    span = CHUNK + WIDTH - 1
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(data), batch)
        chunks = np.zeros((batch, span), np.uint8)
        places = np.empty(batch, np.int64)
        for row, i in enumerate(picked):
            piece = data[i][rng.integers(len(data[i]))]
            chunks[row, : len(piece)] = piece
            places[row] = len(piece) - WIDTH + 1
        seen = net.embed[chunks].reshape(batch, -1)
        windows = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]
        windows = np.ascontiguousarray(windows)
        found = windows @ net.filters
        found[np.arange(CHUNK)[None, :] >= places[:, None]] = -np.inf
        at = found.argmax(1)  # (batch, FILTERS)
        best = np.take_along_axis(found, at[:, None, :], 1)[:, 0] + net.bias
        active = np.maximum(best, 0)
        error = (1 / (1 + np.exp(-(active @ net.out + net.offset))) - truth[picked]) / batch
        back = error[:, None] * net.out * (best > 0)
        strongest = windows[np.arange(batch)[:, None], at]  # (batch, FILTERS, WIDTH * BYTE_SIZE)
        into = (back[:, :, None] * net.filters.T[None]).reshape(batch, FILTERS, WIDTH, BYTE_SIZE)
        embed = np.zeros_like(net.embed)
        np.add.at(embed, chunks[np.arange(batch)[:, None, None], at[:, :, None] + np.arange(WIDTH)], into)
        slopes = [embed, np.einsum("bf,bfw->wf", back, strongest), back.sum(0), active.T @ error, error.sum(keepdims=True)]
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (mean, square) in zip(net.weights(), slopes, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return net


def labelled_sample(
    documents: DataFrame, labels: DataFrame, rows: int, chunks: int, key: str, text: str, label: str
) -> tuple[list[list[bytes]], list[int]]:
    """At most ``rows`` labelled texts, chosen by a hash of their key, each as at most
    ``chunks`` chunks from all over it: what the driver may hold, whatever the input."""
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("id"), F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)

    @F.pandas_udf("array<binary>")
    def drawn(texts: pd.Series) -> pd.Series:
        return pd.Series([training_chunks(t, chunks) for t in texts], dtype=object)

    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = sorted(map(tuple, texts.select("id", drawn("text"), "label").collect()))
    return [[bytes(c) for c in t] for _, t, _ in found[:rows]], [int(y) for *_, y in found[:rows]]


def quality_score(net: Network, text: Column) -> Column:
    """Each text's probability of good quality; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return score(text)


def in_fold(key: Column, folds: int = 5) -> Column:
    """Whether a row is held out: its key's CRC-32 as text is a multiple of ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_quality(
    documents: DataFrame, labels: DataFrame, rows: int = 6000, chunks: int = 48,
    key: str = "doc_id", text: str = "text", label: str = "quality",
) -> Network:
    """A network fitted to labelled rows that are not held out."""
    return train(*labelled_sample(documents, labels.where(~in_fold(F.col(key))), rows, chunks, key, text, label))


def scored_documents(documents: DataFrame, net: Network, threshold: float = 0.3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on).

    The score uses the whole text and nothing else. Repeated rows give repeated
    results; other columns are ignored.
    """
    return documents.select(
        F.col(key), in_fold(F.col(key)).alias("held_out"), quality_score(net, F.col(text)).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
