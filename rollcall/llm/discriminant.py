"""Quality of documents by a regularised quadratic discriminant.

Counts of a text become a few statistics on a logarithmic scale.  Both classes,
poor and good, are normal distributions over them, each with its own mean and a
covariance that is shrunk towards the variances of all documents.  A document's
score is the difference of its log densities, from Mahalanobis distances with the
Cholesky factors that the model keeps, turned into a probability.

Means and covariances come from sums over all labelled documents, so the fit
reads any number of them and brings only sums to Spark's driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.quality import SYMBOLS, Lines
from rollcall.llm.words import map_slices, mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shares of short texts say little, so every share counts this many ordinary words more.
USUAL_WORDS = 10
SHRINKAGE = 0.05
# Log density differences beyond this leave no doubt; the calibration counts whole steps of them.
FARTHEST = 50

_UPPER, _DIGIT, _STOP, _SYMBOL, _OTHER = (np.zeros(256, bool) for _ in range(5))
_UPPER[ord("A") : ord("Z") + 1] = True
_DIGIT[ord("0") : ord("9") + 1] = True
_STOP[list(b".,?!")] = True
_SYMBOL[list(SYMBOLS)] = True
_OTHER[33:127] = True
_OTHER[ord("a") : ord("z") + 1] = False
_OTHER &= ~(_UPPER | _DIGIT | _STOP | _SYMBOL)


def _statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text."""
    lines = Lines(column)
    texts, counts = lines.texts, lines.counted()
    words = counts["n_words"]
    owner = np.repeat(np.arange(len(texts)), words)
    hashes = texts.hashes(texts.starts, texts.ends) ^ mix(owner.astype(np.uint64))
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    _, first = np.unique(hashes, return_index=True)

    def share(count: np.ndarray, usual: float = 0.0, of: np.ndarray = words) -> np.ndarray:
        return (count + USUAL_WORDS * usual) / (of + USUAL_WORDS)

    def percent(count: np.ndarray, usual: float = 0.0, of: np.ndarray = words) -> np.ndarray:
        return np.log1p(100 * share(count, usual, of))

    columns = [
        np.log1p(words),
        np.log1p(lines.counts),
        np.log(share(counts["word_chars"], 5.5)),
        np.log(share(np.bincount(owner[first], minlength=len(texts)), 0.9)),
        percent(np.bincount(owner, again, len(texts))),
        percent(counts["n_repeat_words"]),
        percent(counts["n_dup_lines"], of=lines.counts),
        percent(counts["n_symbols"]),
        *(percent(texts.total(kind[texts.data]), usual) for kind, usual in ((_UPPER, 0.1), (_DIGIT, 0), (_STOP, 0.15), (_OTHER, 0))),
    ]
    return np.stack(columns, axis=1)


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``worded`` (it has a word) and its ``statistics``.

    Null and empty texts have no word.  Repeated rows stay; other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = _statistics(batch.column(1))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows[:, 0] > 0), _lists(rows)], [id_column, "worded", "statistics"])

    schema = T.StructType([docs.schema[id_column], T.StructField("worded", T.BooleanType()), T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)


@dataclass
class Discriminant:
    """Class means, inverted Cholesky factors of the covariances and the calibration.

    Without documents of both classes there is nothing to tell apart: ``means`` is
    empty and every text has the chance ``start``.
    """

    start: float = 0.5
    means: list[np.ndarray] = field(default_factory=list)
    factors: list[np.ndarray] = field(default_factory=list)
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def from_sums(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
        """From both classes' number of rows, sums of the statistics and of their products."""
        model = cls(float((counts[1] + 1) / (counts.sum() + 2)))
        if counts.min() < 2:
            return model
        mean = sums.sum(axis=0) / counts.sum()
        spread = np.diag(np.diag(squares.sum(axis=0) / counts.sum() - np.outer(mean, mean)) + 1e-6)
        for count, total, products in zip(counts, sums, squares):
            own = products / count - np.outer(total, total) / count**2
            model.means.append(total / count)
            model.factors.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * own + shrinkage * spread)))
        return model

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log density as a good document less that as a poor one."""
        poor, good = (np.log(np.diag(factor)).sum() - (((rows - mean) @ factor.T) ** 2).sum(axis=1) / 2 for mean, factor in zip(self.means, self.factors))
        return np.clip(good - poor, -FARTHEST, FARTHEST)

    def calibrate(self, difference: np.ndarray, good: np.ndarray, poor: np.ndarray) -> None:
        """Fits the chance of a good document to the numbers of both at each difference.

        One made-up document of each class at either end keeps the fit finite
        where the differences tell the classes apart without error.
        """
        x = np.stack((np.concatenate((difference, [-FARTHEST, FARTHEST])) / FARTHEST, np.ones(len(difference) + 2)), axis=1)
        yes, no = np.append(good, [1, 1]), np.append(poor, [1, 1])
        found = np.zeros(2)
        for _ in range(50):
            chance = 1 / (1 + np.exp(-x @ found))
            weight = (yes + no) * chance * (1 - chance)
            found += np.linalg.solve((x * weight[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (yes - (yes + no) * chance))
            found = np.clip(found, -500, 500)
        self.slope, self.shift = float(found[0] / FARTHEST), float(found[1])

    def chance(self, rows: np.ndarray) -> np.ndarray:
        if not self.means:
            return np.full(len(rows), self.start)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(rows) + self.shift, -500, 500)))


def fit_discriminant(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> Discriminant:
    """The model of all documents in ``statistics`` that ``labels`` marks 0 or 1."""
    known = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("int").alias("good"))
    rows = statistics.where("worded").join(known, id_column).select("good", "statistics")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x = _rows(batch.column(1))
            x = np.concatenate((np.ones((len(x), 1)), x), axis=1)
            good = batch.column(0).to_numpy()
            for label in np.unique(good):
                own = x[good == label]
                sums[int(label)] = sums.get(int(label), 0) + own.T @ own
        for label, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, label)), pa.array(np.arange(total.size)), pa.array(total.ravel())], ["good", "place", "total"])

    added = rows.mapInArrow(add_up, "good long, place long, total double").groupBy("good", "place").agg(F.sum("total").alias("total")).toArrow()
    width = 1 + len(_statistics(pa.array([""]))[0])
    products = np.zeros((2, width * width))
    products[added.column("good").to_numpy(), added.column("place").to_numpy()] = added.column("total").to_numpy()
    products = products.reshape(2, width, width)
    model = Discriminant.from_sums(products[:, 0, 0], products[:, 0, 1:], products[:, 1:, 1:])
    if model.means:

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                steps = np.round(model.difference(_rows(batch.column(1)))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(steps)], ["good", "step"])

        steps = rows.mapInArrow(measure, "good int, step long").groupBy("step").agg(F.sum("good").alias("good"), F.count_if(F.col("good") == 0).alias("poor")).toArrow()
        model.calibrate(*(steps.column(name).to_numpy() for name in ("step", "good", "poor")))
    return model


def quality_chances(statistics: DataFrame, model: Discriminant, id_column: str = "doc_id") -> DataFrame:
    """Per document its id and ``score``, the chance from 0 to 1 that it is good; 0 without a word."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worded = batch.column(1).to_numpy(zero_copy_only=False)
            scores = np.where(worded, model.chance(_rows(batch.column(2))), 0.0) if len(worded) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [id_column, "score"])

    schema = T.StructType([statistics.schema[id_column], T.StructField("score", T.DoubleType())])
    return statistics.select(id_column, "worded", "statistics").mapInArrow(work, schema)
