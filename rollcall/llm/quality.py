"""Keep documents that are mostly content, judged line by line.

A linear-chain conditional random field labels every line as content or
boilerplate; Viterbi decoding finds the best label sequence of a document, so a
doubtful line follows its neighbours.  A document stays if enough of its words
lie in content lines.  Two plain rules come first: very short texts and texts
that repeat themselves go.

The model is fitted on a bounded sample of labelled documents.  Every line of a
sampled document takes the document's label.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.words import SHINGLE_WORDS, Texts, map_slices, mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 3000
TRAINING_LINES = 64

SYMBOLS = b"#*$%&|<>"
_SYMBOL, _UPPER, _DIGIT, _MARK, _STOP = (np.zeros(256, bool) for _ in range(5))
_SYMBOL[list(SYMBOLS)] = True
_UPPER[ord("A") : ord("Z") + 1] = True
_DIGIT[ord("0") : ord("9") + 1] = True
_MARK[list(b"!\"'()+-/:;=@[]^_`{}~\\")] = True
_STOP[list(b".,?")] = True

FEATURES = 10


class Lines:
    """The lines of many texts, with the counts that the rules need."""

    def __init__(self, column: pa.Array):
        texts = self.texts = Texts(column)
        breaks = np.flatnonzero(texts.data == 10)
        # Every text has a line more than it has line feeds; an empty text has one empty line.
        self.counts = texts.total(texts.data == 10) + 1
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = np.sort(np.concatenate((texts.bounds[:-1], breaks + 1)), kind="stable")
        self.ends = np.sort(np.concatenate((texts.bounds[1:], breaks)), kind="stable")
        self.words = np.searchsorted(texts.starts, self.ends) - np.searchsorted(texts.starts, self.starts)
        self.chars = (texts.data & 0xC0) != 0x80

        key = texts.hashes(self.starts, self.ends) ^ mix(self.owner.astype(np.uint64))
        worded = np.flatnonzero(self.words > 0)
        _, new = np.unique(key[worded], return_index=True)
        self.repeats = np.zeros(len(key), bool)
        self.repeats[worded] = True
        self.repeats[worded[new]] = False

        # Words in a window that the text holds twice or more.
        windows, first = texts.shingles(SHINGLE_WORDS)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        _, inverse, times = np.unique(windows ^ mix(owner.astype(np.uint64)), return_inverse=True, return_counts=True)
        at = (np.arange(len(windows)) - first[owner] + texts.first[owner])[times[inverse] > 1]
        cover = np.zeros(len(texts.starts) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + SHINGLE_WORDS, -1)
        self.repeated_words = np.cumsum(cover)[:-1] > 0

    def total(self, marks: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each line."""
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[self.first])

    def counted(self) -> dict[str, np.ndarray]:
        """Per text, the counts of the plain rules."""
        texts = self.texts
        repeated = np.concatenate(([0], np.cumsum(self.repeated_words)))[texts.first]
        return {
            "n_words": np.diff(texts.first),
            "word_chars": texts.total(self.chars & texts.inside),
            "n_symbols": texts.total(_SYMBOL[texts.data]),
            "n_dup_lines": self.total(self.repeats),
            "n_repeat_words": np.diff(repeated),
        }

    def features(self) -> np.ndarray:
        """A row of numbers from 0 to about 1 for each line."""
        texts, data = self.texts, self.texts.data

        def within(marks: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(marks)))
            return sums[self.ends] - sums[self.starts]

        size = np.maximum(within(self.chars), 1)
        words = np.maximum(self.words, 1)
        last = np.where(self.ends > self.starts, data[np.maximum(self.ends - 1, 0)] if len(data) else 0, 0)
        columns = [
            np.ones(len(size)),
            np.minimum(within(_SYMBOL[data]) / words, 2) / 2,
            within(_UPPER[data]) / size,
            within(_DIGIT[data]) / size,
            np.minimum(within(_MARK[data]) / words, 2) / 2,
            np.minimum(within(_STOP[data]) / words, 1),
            _STOP[last],
            np.minimum(size / words, 20) / 20,
            np.minimum(np.log1p(self.words), 6) / 6,
            self.repeats,
        ]
        return np.stack(columns, axis=1).astype(np.float64)


@dataclass
class LineModel:
    """Weights of a two-label chain: label 1 is content, 0 boilerplate."""

    emission: np.ndarray
    transition: np.ndarray

    def content(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The Viterbi label of every line; ``first`` holds each text's first line.

        All texts advance by a line at a time, longest texts first, so that each
        step works on a leading part of the arrays.
        """
        score = features @ self.emission
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        starts, lengths = first[:-1][order], counts[order]
        best = np.zeros((len(order), 2))
        came = np.zeros((len(score), 2), np.int8)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths, -step, side="left"))
            at = starts[:active] + step
            if step:
                paths = best[:active, :, None] + self.transition
                came[at] = paths.argmax(axis=1)
                best[:active] = paths.max(axis=1)
            best[:active, 1] += score[at]
        labels = np.zeros(len(score), np.int8)
        label = best.argmax(axis=1)
        for step in range(int(lengths[0]) - 1 if len(lengths) else -1, -1, -1):
            active = int(np.searchsorted(-lengths, -step, side="left"))
            at = starts[:active] + step
            labels[at] = label[:active]
            label[:active] = came[at, label[:active]]
        return labels.astype(bool)


def _logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression."""
    weight = np.full(len(y), 1 / len(y))
    found = np.zeros(x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ ((y - chance) * weight) - decay * found
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + decay * np.eye(x.shape[1])
        found = found + np.linalg.solve(bend, slope)
    return found


def fit_line_model(sequences: list[np.ndarray], labels: list[int]) -> LineModel:
    """Piecewise training: the line factors by themselves, then the pair factors.

    A poor document also has ordinary lines.  So the first fit, on the documents'
    labels, decides which of its lines are boilerplate, and a second fit learns
    from those.  The pair factors are the log odds of neighbouring labels over
    chance.  Without both labels in the sample there is nothing to tell apart;
    the model then calls every line content.
    """
    everything = LineModel(np.eye(1, FEATURES).ravel(), np.zeros((2, 2)))
    if len(set(labels)) < 2:
        return everything
    x = np.concatenate(sequences)
    good = np.repeat(np.array(labels, bool), [len(lines) for lines in sequences])
    content = good | (x @ _logistic(x, good) > 0)
    if content.all():
        return everything
    inner = np.ones(len(x), bool)
    inner[np.cumsum([len(lines) for lines in sequences]) - 1] = False
    inner = np.flatnonzero(inner)
    pairs = np.ones((2, 2))
    np.add.at(pairs, (content[inner].astype(int), content[inner + 1].astype(int)), 1)
    pairs /= pairs.sum()
    return LineModel(_logistic(x, content), np.log(pairs / (pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0))))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> LineModel:
    """Fits the model on documents with a known quality of 0 or 1.

    At most ``TRAINING_DOCUMENTS`` documents are used, picked by a hash of their
    ids, and the first ``TRAINING_LINES`` lines of each.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
    known = known.orderBy(F.xxhash64("_id"), "_id", "_label").limit(TRAINING_DOCUMENTS)
    sample = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(F.broadcast(known), "_id").select("_id", "_label", "text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = Lines(batch.column(2))
        x = lines.features()
        parts = [x[a : min(b, a + TRAINING_LINES)].ravel() for a, b in zip(lines.first[:-1], lines.first[1:])]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts, pa.list_(pa.float64()))], ["_id", "_label", "x"])

    schema = T.StructType([sample.schema["_id"], sample.schema["_label"], T.StructField("x", T.ArrayType(T.DoubleType()))])
    rows = sorted(map_slices(sample, "text", work, schema).collect(), key=lambda row: (row["_id"], row["_label"], row["x"]))
    return fit_line_model([np.array(row["x"]).reshape(-1, FEATURES) for row in rows], [row["_label"] for row in rows])


def _judged(column: pa.Array, model: LineModel) -> dict[str, np.ndarray]:
    lines = Lines(column)
    found = lines.counted()
    content = model.content(lines.features(), lines.first)
    share = lines.total(lines.words * content) / np.maximum(found["n_words"], 1)
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    return found | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= MIN_CONTENT_SHARE)}


def judge(docs: DataFrame, model: LineModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: the counts, the plain rules' and the final verdict.

    Null and empty texts have no word and fail.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _judged(batch.column(1), model)
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], [id_column, *found])

    counts = [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    schema = T.StructType([docs.schema[id_column], *counts, T.StructField("base_failed", T.BooleanType()), T.StructField("content_share", T.DoubleType()), T.StructField("kept", T.BooleanType())])
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)


def keep_content(docs: DataFrame, model: LineModel, text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    at = docs.columns.index(text_column)
    return map_slices(docs, text_column, lambda batch: batch.filter(pa.array(_judged(batch.column(at), model)["kept"])), docs.schema)
