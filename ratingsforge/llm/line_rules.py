"""Keep or drop documents by their lines.

A linear-chain conditional random field labels every line as content or
boilerplate: what a line looks like votes for a label, and neighbouring lines tend to
share one. Viterbi decoding finds the best sequence of labels, and a document stays if
enough of its text lies in content lines and a few plain measures are in order.

The field is fitted to documents labelled as a whole. At first their lines share that
label; then lines of bad documents that look like content are relabelled, and
the field is fitted again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsforge.llm.quality import in_fold

SYMBOLS, MARKS, DIGITS = b"#*$%&|<>", b".,;:!?", b"0123456789"
BLANKS = " \t\n\v\f\r"
BINS = 12  # values per line feature
FEATURES = 9
RUN = 64  # lines of a labelled document that are learned from


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: the bin of each feature, numbered over all features."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        n = max(1, len(words))
        per_word = lambda kind: (len(line) - len(line.translate(None, kind))) / n
        rows.append((
            len(words).bit_length(), 10 * per_word(SYMBOLS), 10 * per_word(MARKS), 10 * per_word(DIGITS),
            10 * len(set(words)) / n, 10 * sum(map(bytes.isupper, words)) / n, len(line) / n, line in seen,
            line.rstrip()[-1:] in (b".", b"!", b"?"),
        ))
        seen.add(line)
    bins = np.minimum(np.array(rows, float).reshape(-1, FEATURES), BINS - 1).astype(np.int32)
    return bins + BINS * np.arange(FEATURES, dtype=np.int32)


@dataclass
class LineField:
    """``weights``: how far each feature bin speaks for content; ``follow[a, b]``: how well
    label b follows label a (0 boilerplate, 1 content)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BINS * FEATURES))
    follow: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels of a document's lines; ties are content."""
        (stay0, to1), (to0, stay1) = self.follow.tolist()
        zero = one = 0.0
        before0, before1 = [], []  # whether the best way to a label comes from content
        for i, vote in enumerate(self.weights[features].sum(1).tolist()):
            if i:
                before0.append(one + to0 >= zero + stay0)
                before1.append(one + stay1 >= zero + to1)
                zero, one = max(one + to0, zero + stay0), max(one + stay1, zero + to1)
            one += vote
        found = [one >= zero]
        for from0, from1 in zip(reversed(before0), reversed(before1)):
            found.append(from1 if found[-1] else from0)
        return np.array(found[::-1][: len(features)], bool)


def _expected(votes: np.ndarray, real: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of content, and the expected number of each pair of
    neighbouring labels, by the forward-backward algorithm over padded documents."""
    n, length = votes.shape
    unary = np.stack([np.zeros_like(votes), votes], 2)
    ahead, back = unary.copy(), np.zeros((n, length, 2))
    total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    for t in range(1, length):
        ahead[:, t] = np.where(real[:, t, None], total(ahead[:, t - 1, :, None] + follow, 1) + unary[:, t], ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = total(follow + (unary[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        back[:, t] = np.where(real[:, t + 1, None], step, back[:, t + 1])
    norm = total(ahead[:, -1], 1)
    content = np.exp(ahead[:, :, 1] + back[:, :, 1] - norm[:, None]) * real
    pairs = ahead[:, :-1, :, None] + follow + (unary[:, 1:] + back[:, 1:])[:, :, None, :] - norm[:, None, None, None]
    return content, (np.exp(np.minimum(pairs, 0)) * real[:, 1:, None, None]).sum((0, 1))


def _fit(features: np.ndarray, real: np.ndarray, truth: np.ndarray, good: np.ndarray, steps: int, batch: int = 256) -> LineField:
    """Maximum likelihood by Adam on random documents, good and bad ones equally
    often, with a light pull to zero."""
    rng, found = np.random.default_rng(5), LineField()
    kinds = [x for x in (np.flatnonzero(good), np.flatnonzero(~good)) if len(x)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (found.weights, found.follow)]
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(x, batch // len(kinds)) for x in kinds])
        f, r, y = features[picked], real[picked], truth[picked]
        content, pairs = _expected(found.weights[f].sum(2) * r, r, found.follow)
        apart = np.repeat(((y - content) * r).ravel(), FEATURES)
        votes = np.bincount(f.ravel(), apart, BINS * FEATURES)
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][r[:, 1:]].astype(int), y[:, 1:][r[:, 1:]].astype(int)), 1)
        for w, slope, (mean, square) in zip((found.weights, found.follow), (votes, seen - pairs), moments):
            slope = slope / batch - 0.0003 * w
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return found


def train(documents: list[np.ndarray], good: list[int], steps: int = 300) -> LineField:
    """A field fitted to the line features of documents labelled 1 (good) or 0.
    Without documents it takes every line for content."""
    rows = [(d[:RUN], y) for d, y in zip(documents, good) if len(d)]
    if not rows:
        return LineField()
    features = np.zeros((len(rows), RUN, FEATURES), np.int32)
    real, truth = np.zeros((len(rows), RUN), bool), np.zeros((len(rows), RUN))
    for i, (d, y) in enumerate(rows):
        features[i, : len(d)], real[i, : len(d)], truth[i, : len(d)] = d, True, y
    are_good = np.array([y == 1 for _, y in rows])
    first = _fit(features, real, truth, are_good, steps)
    alone = first.weights[features].sum(2) > 0  # what each line looks like by itself
    return _fit(features, real, np.where(alone & real, 1.0, truth), are_good, steps)


def fit_lines(
    documents: DataFrame, labels: DataFrame, rows: int = 4000, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> LineField:
    """A field fitted to at most ``rows`` labelled documents, chosen by a hash of their
    key; of each, up to 64 lines in a row from a hashed place are learned from. The fold
    held out for measuring quality isn't used."""
    chosen = labels.where(F.col(label).isNotNull() & ~in_fold(F.col(key))).select(F.col(key).alias("id"), F.col(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)

    @F.pandas_udf("array<int>")
    def described(texts: pd.Series, places: pd.Series) -> pd.Series:
        found = []
        for t, place in zip(texts, places):
            lines = [x for x in (t or "").encode("utf-8", "replace").split(b"\n") if x.split()]
            start = place % max(1, len(lines) - RUN + 1)
            found.append(line_features(lines)[start : start + RUN].ravel())
        return pd.Series(found, dtype=object)

    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = texts.select("id", "label", described("text", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2**31))).alias("f")).collect()
    found = sorted(((r["id"], r["label"], r["f"]) for r in found))[:rows]
    return train([np.array(f, np.int32).reshape(-1, FEATURES) for *_, f in found], [y for _, y, _ in found])


def repeated_words(words: list[bytes], run: int = 5) -> int:
    """Words that lie in a run of five words found more than once in the text."""
    n = len(words) - run + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words])
    runs = ids
    for k in range(1, run):  # number the runs one word longer
        runs, often = np.unique(runs[:-1] * len(known) + ids[k:], return_inverse=True, return_counts=True)[1:]
    covered, repeated = np.zeros(len(words), bool), often[runs] > 1
    for k in range(run):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def measures(text: str, found: LineField) -> tuple[int, int, int, int, int, float]:
    """Words, characters in words, symbols, repeated lines, repeated words, and the
    share of the text that lies in content lines."""
    data = text.encode("utf-8", "replace")
    lines, words = [x for x in data.split(b"\n") if x.split()], data.split()
    if not words:
        return 0, 0, sum(map(text.count, SYMBOLS.decode())), 0, 0, 0.0
    sizes = np.array([len(x) for x in lines])
    content = float(sizes[found.labels(line_features(lines))].sum() / sizes.sum())
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS.decode())),
        len(lines) - len(set(lines)), repeated_words(words), content,
    )


def line_rules(
    documents: DataFrame, found: LineField, least_content: float = 0.5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: its key, ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in runs of
    five found more than once), ``base_failed`` (under ten words, or over a fifth of them
    repeated), ``kept``, and ``content``, the share of the text in content lines.

    Lines without a word don't count. Null and empty texts have no words and are not
    kept. Repeated rows give repeated results; other columns are ignored.
    """
    kind = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content double"

    @F.pandas_udf(kind)
    def measured(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in kind.split(", ")]
        return pd.DataFrame([measures(t or "", found) for t in texts], columns=names)

    rows = documents.select(F.col(key).alias("id"), measured(text).alias("m")).select("id", "m.*")
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return rows.withColumn("base_failed", failed).select(
        F.col("id").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("content") >= least_content)).alias("kept"), "content",
    )
