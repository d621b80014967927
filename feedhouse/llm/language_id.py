"""Identify languages with a small convolutional network over bytes.

Filters of several widths slide over windows of ``WINDOW`` bytes, each keeps its highest response, and
a softmax turns those into language probabilities. Numpy trains the network on a bounded sample of
labelled text; Spark applies it to every window of every text. With bytes as input a filter is a table
lookup, so two neighbouring bytes share one lookup when the network is applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.common import row_key, text_of

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8                 # of each width
SAMPLE_PER_LANGUAGE = 600   # labelled documents that training uses at most, about
EPOCHS = 30
CHUNK_WINDOWS = 512         # windows that are in memory at a time
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filters by width (width, 256, FILTERS), output weights and bias, and the languages."""

    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """For each width, the filters' response at every place of every window."""
        return [sum(f[j][x[:, j:x.shape[1] - len(f) + 1 + j]] for j in range(len(f))) for f in self.filters]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def as_windows(text: str) -> np.ndarray:
    """All bytes of the text as rows of WINDOW bytes, the last one filled up with spaces."""
    raw = text.encode("utf-8", "replace")
    raw += b" " * (-len(raw) % WINDOW)
    return np.frombuffer(raw, np.uint8).reshape(-1, WINDOW)


def train_network(texts: list[str], labels: list[str], seed: int = 5) -> ByteNetwork:
    """Train on one window for each text; half of the windows are shortened to learn short texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x = np.stack([as_windows(t)[0] for t in texts]).copy()
    y = np.array([languages.index(label) for label in labels])
    for row in rng.permutation(len(x))[: len(x) // 2]:
        x[row, rng.integers(12, WINDOW):] = 32
    net = ByteNetwork([rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32), languages)
    parameters = [*net.filters, net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step, lanes = 0, np.arange(FILTERS)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            xb = x[batch]
            found = net.responses(xb)
            features = np.concatenate([r.max(axis=1) for r in found], axis=1)
            wrong = net.probabilities(features)
            wrong[np.arange(len(batch)), y[batch]] -= 1
            wrong /= len(batch)
            back = wrong @ net.weights.T
            gradients = []
            for i, (f, r) in enumerate(zip(net.filters, found)):
                g, at = np.zeros_like(f), r.argmax(axis=1)  # only the highest response learns
                for j in range(len(f)):
                    np.add.at(g[j], (np.take_along_axis(xb, at + j, axis=1), lanes[None, :]),
                              back[:, i * FILTERS:(i + 1) * FILTERS])
                gradients.append(g)
            gradients += [features.T @ wrong, wrong.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(parameters, gradients, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def _predictor(net: ByteNetwork):
    """A function from texts to (language, score) over all their windows."""
    two = [f[0][:, None, :] + f[1][None, :, :] for f in net.filters]
    two = [t.reshape(65536, FILTERS) for t in two]
    last_two = (net.filters[2][2][:, None, :] + net.filters[2][3][None, :, :]).reshape(65536, FILTERS)

    def chunk(x: np.ndarray) -> np.ndarray:
        pairs = x[:, :-1].astype(np.intp) * 256 + x[:, 1:]
        narrow = two[0].take(pairs, axis=0).max(axis=1)
        middle = (two[1].take(pairs[:, :-1], axis=0) + net.filters[1][2].take(x[:, 2:], axis=0)).max(axis=1)
        wide = (two[2].take(pairs[:, :-2], axis=0) + last_two.take(pairs[:, 2:], axis=0)).max(axis=1)
        return net.probabilities(np.concatenate([narrow, middle, wide], axis=1))

    def predict(texts: list[str]) -> tuple[list[str], list[float]]:
        names, scores, waiting, held = [], [], [], 0

        def flush():
            if not waiting:
                return
            x = np.concatenate(waiting)
            p = np.concatenate([chunk(x[i:i + CHUNK_WINDOWS]) for i in range(0, len(x), CHUNK_WINDOWS)])
            sizes = np.array([len(w) for w in waiting])
            mean = np.add.reduceat(p, np.concatenate([[0], np.cumsum(sizes)[:-1]])) / sizes[:, None]
            names.extend(net.languages[i] for i in mean.argmax(axis=1))
            scores.extend(np.clip(mean.max(axis=1), 0, 1).astype(float).tolist())
            waiting.clear()

        for text in texts:
            windows = as_windows(text or " ")
            waiting.append(windows)
            held += len(windows)
            if held >= CHUNK_WINDOWS:
                flush()
                held = 0
        flush()
        return names, scores

    return predict


def sample_labelled(docs: DataFrame) -> tuple[list[str], list[str]]:
    """(texts, languages): a window from a random place of about SAMPLE_PER_LANGUAGE texts each."""
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    share = F.lit(0.0)
    for r in docs.where(F.col("lang").isNotNull()).groupBy("lang").count().collect():
        share = F.when(F.col("lang") == r["lang"], min(1.0, SAMPLE_PER_LANGUAGE / r["count"])).otherwise(share)
    chosen = F.pmod(F.xxhash64(F.lit(1), row_key()), F.lit(1_000_000)) < share * 1_000_000
    start = F.pmod(row_key(), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    rows = labelled.where(chosen).select("lang", F.substring(F.col("text"), start, F.lit(WINDOW)).alias("text"))
    rows = sorted(map(tuple, rows.collect()))
    return [text for _, text in rows], [lang for lang, _ in rows]


def identify_languages(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """``docs`` plus lang_pred and score (0 to 1), learned from the labelled rows that are not held out.

    docs: doc_id, text, lang and any other columns. A text that is missing or has no letter, and every
    text when no row is labelled, is 'und' with score 0. Columns of these names are replaced; repeated
    rows are judged alike; the labels, ids and sources never enter a prediction.
    """
    texts, labels = sample_labelled(docs if held_out is None else docs.where(~F.coalesce(held_out, F.lit(False))))
    kept = docs.select(*[c for c in docs.columns if c.lower() not in ("lang_pred", "score")])
    if not texts:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    net = train_network(texts, labels)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        run = _predictor(net)
        for batch in batches:
            names, scores = run(batch.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    letters = text_of().rlike(r"\p{L}")
    rows = kept.select(F.struct(*kept.columns).alias("doc"), letters.alias("letters"), predict(text_of()).alias("p"))
    return rows.select("doc.*", F.when(F.col("letters"), F.col("p.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(F.col("letters"), F.col("p.score")).otherwise(0.0).alias("score"))


def keep_identified(docs: DataFrame, least: float = 0.35) -> DataFrame:
    """The documents whose language is known: one language has at least ``least`` of the score.

    Without a single labelled text there is nothing to tell languages by, and all documents stay.
    """
    if docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).isEmpty():
        return docs
    rows = identify_languages(docs)
    return rows.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*docs.columns)
