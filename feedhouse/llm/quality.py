"""Score text quality with a regularised quadratic discriminant over document statistics.

The statistics are plain SQL expressions over the whole text. Fitting needs only sums of products
per class, which Spark combines before its shuffle; the two small covariance matrices are shrunk
towards their common one, factored once, and the factors become constants of the scoring expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.common import let, text_of
from feedhouse.session import stored

STATISTICS = ["words", "distinct", "upper", "symbols", "digits", "word_length"]


def document_statistics(text: Column) -> Column:
    """array<double> in the order of ``STATISTICS``, transformed towards normal distributions."""
    def count(t, other):
        return F.length(F.regexp_replace(t, other, "")).cast("double")

    def of(t):
        def of_words(words):
            n = F.size(words).cast("double")
            chars = F.greatest(F.length(t), F.lit(1)).cast("double")
            return F.array(F.log1p(n),
                           F.size(F.array_distinct(words)) / n,
                           F.sqrt(count(t, r"[^\p{Lu}]+") / chars),
                           F.sqrt(count(t, r"[\p{L}\p{N}\s.,]+") / chars),
                           F.sqrt(count(t, r"[^\p{N}]+") / chars),
                           F.log(chars / n))
        return let(F.split(t, r"\s+"), of_words)
    return let(text, of)


@dataclass
class QuadraticDiscriminant:
    """Per class: log prior, mean, inverse Cholesky factor and log determinant of the covariance."""

    priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_dets: list[float]

    def log_odds(self, x: Column) -> Column:
        """Log density difference of class 1 and class 0 from Mahalanobis distances."""
        return self._log_density(x, 1) - self._log_density(x, 0)

    def _log_density(self, x: Column, c: int) -> Column:
        total = F.lit(0.0)
        for j, row in enumerate(self.factors[c]):
            z = F.lit(0.0)
            for k in range(j + 1):
                z = z + F.lit(float(row[k])) * (F.get(x, F.lit(k)) - F.lit(float(self.means[c][k])))
            total = total + z * z
        return F.lit(self.priors[c] - 0.5 * self.log_dets[c]) - total / 2


def fit_discriminant(rows: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-4) -> QuadraticDiscriminant | None:
    """Fit on (x array<double>, label 0/1); None unless both classes have at least two rows."""
    d = len(STATISTICS)
    x = [F.get("x", F.lit(i)) for i in range(d)]
    sums = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("s"),
        F.array(*[F.sum(x[i] * x[j]) for i in range(d) for j in range(d)]).alias("p")).collect()
    by_label = {int(r.label): r for r in sums if r.label in (0, 1)}
    if len(by_label) < 2 or min(r.n for r in by_label.values()) < 2:
        return None
    n = {c: r.n for c, r in by_label.items()}
    means = {c: np.array(r.s) / r.n for c, r in by_label.items()}
    covariances = {c: np.array(r.p).reshape(d, d) / r.n - np.outer(means[c], means[c]) for c, r in by_label.items()}
    common = sum(n[c] * covariances[c] for c in (0, 1)) / (n[0] + n[1])
    model = QuadraticDiscriminant([], [], [], [])
    for c in (0, 1):
        shrunk = (1 - shrinkage) * covariances[c] + shrinkage * common + ridge * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        model.priors.append(float(np.log(n[c] / (n[0] + n[1]))))
        model.means.append(means[c])
        model.factors.append(np.linalg.inv(factor))
        model.log_dets.append(float(2 * np.log(np.diag(factor)).sum()))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    labels: (doc_id, quality 0/1). Rows for which ``held_out`` holds, rows without an id, and ids
    whose labels disagree teach nothing. score (0 to 1) is higher where label 1 is likelier; the log
    odds are divided by the number of statistics so that sure scores still differ. A missing text is
    scored as an empty one. Without two labelled rows of each class every score is 0.5.
    """
    rows = stored(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                              document_statistics(text_of()).alias("x")))
    agreed = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("most"))
              .where(F.col("label") == F.col("most")).select("doc_id", "label"))
    model = fit_discriminant(rows.where(~F.col("held_out")).join(agreed, "doc_id"))
    odds = F.lit(0.0) if model is None else model.log_odds(F.col("x")) / len(STATISTICS)
    return (rows.select("doc_id", "held_out", (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
