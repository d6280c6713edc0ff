"""The highest-scoring documents for each of a set of query texts.

A document's score adds up, over the query's terms, a weight for how rare the term
is times a saturating share for how often the document has it, in whole numbers,
so every run and every partition gives the same scores.

Each task indexes its documents, a shard of bounded size at a time.  The posting
list of a term is cut into blocks of similar documents: every so many documents one
is a centre, and the others join the centre whose vector of gains points most in
their direction.  A block keeps a summary, the highest gain of any of its documents
for every term.  A query's score with the summary bounds its score with each
document of the block, so a block is skipped exactly if that bound is below the
least score that still counts.  Lists are cut when a query first needs them.

Weights come from counts over all documents; the best of all tasks merge exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import stored
from rollcall.llm.words import Texts, map_slices, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEST = 10
SHARD_TERMS = 4_000_000
# A list is cut into blocks of about this many documents, but into this many blocks at most.
BLOCK_DOCUMENTS = 32
MOST_BLOCKS = 1024
DIRECTIONS = 64
# Query texts go to all tasks in groups of about this many different terms.
QUERY_TERMS_AT_ONCE = 1_000_000

# Letters, digits and everything beyond ASCII make up terms; A to Z count as a to z.
_PLAIN = np.full(256, 32, np.uint8)
for _first, _last in (b"09", b"az", (128, 255)):
    _PLAIN[_first : _last + 1] = np.arange(_first, _last + 1)
_PLAIN[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _terms(column: pa.Array) -> Texts:
    """The texts' terms, as words."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    plain = _PLAIN[np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]] if data is not None else np.zeros(0, np.uint8)
    return Texts(pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(plain)))


def _counted(owner: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different term of each text, and how often it has it."""
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    at = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1]))) if len(terms) else np.zeros(0, np.int64)
    return owner[at], terms[at], np.diff(np.append(at, len(terms)))


def _postings(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in the vocabulary and count of every known term, and each text's number of terms."""
    texts = _terms(column)
    hashes, lengths = texts.hashes(texts.starts, texts.ends), np.diff(texts.first)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    return *_counted(np.repeat(np.arange(len(texts)), lengths)[known], place[known]), lengths


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of ``counts`` from ``starts``, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Blocks:
    """A posting list cut into blocks of similar documents, each with its summary."""

    def __init__(self, shard: Shard, documents: np.ndarray):
        centres = np.arange(0, len(documents), max(BLOCK_DOCUMENTS, len(documents) // MOST_BLOCKS))
        near = np.zeros(len(documents), np.int64)
        if len(centres) > 1:
            vectors = shard.directions[documents]
            for part in range(0, len(documents), 4096):
                near[part : part + 4096] = np.argmax(vectors[part : part + 4096] @ vectors[centres].T, axis=1)
        order = np.argsort(near, kind="stable")
        self.documents = documents[order]
        self.first = np.flatnonzero(np.append(True, np.diff(near[order]) > 0))
        self.count = len(self.first)
        self.first = np.append(self.first, len(documents))
        held = shard.first[self.documents + 1] - shard.first[self.documents]
        at = _ranges(shard.first[self.documents], held)
        key = np.repeat(np.repeat(np.arange(self.count), np.diff(self.first)), held) * shard.vocabulary + shard.terms[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        self.block, self.term = np.divmod(key[new], shard.vocabulary)
        self.highest = np.maximum.reduceat(shard.gains[at][order], new)

    def bounds(self, asked: np.ndarray) -> np.ndarray:
        """What a document of each block can score at most; ``asked`` is the query's count of each term."""
        ends = np.searchsorted(self.block, np.arange(self.count))
        return np.add.reduceat(self.highest * asked[self.term], ends)


class Shard:
    """The gains of some documents' terms, by document and by term."""

    def __init__(self, owner: np.ndarray, terms: np.ndarray, gains: np.ndarray, ids: np.ndarray, vocabulary: int):
        self.terms, self.gains, self.ids, self.vocabulary = terms, gains, ids, vocabulary
        self.first = np.searchsorted(owner, np.arange(len(ids) + 1))
        order = np.argsort(terms, kind="stable")
        self.listed = owner[order]
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        filled = np.flatnonzero(np.diff(self.lists))
        if len(filled):
            self.highest[filled] = np.maximum.reduceat(gains[order], self.lists[filled])
        # Gains folded into few dimensions, with signs, keep about the angles between documents.
        folded = (terms * 2654435761) >> 7
        signed = np.where(folded // DIRECTIONS % 2, gains, -gains)
        self.directions = np.bincount(owner * DIRECTIONS + folded % DIRECTIONS, signed, len(ids) * DIRECTIONS).reshape(-1, DIRECTIONS).astype(np.float32)
        self.directions /= np.maximum(np.linalg.norm(self.directions, axis=1, keepdims=True), 1e-9)
        self.blocks: dict[int, Blocks] = {}

    def scores(self, documents: np.ndarray, asked: np.ndarray) -> np.ndarray:
        counts = self.first[documents + 1] - self.first[documents]
        at = _ranges(self.first[documents], counts)
        sums = np.concatenate(([0], np.cumsum(self.gains[at] * asked[self.terms[at]])))
        ends = np.cumsum(counts)
        return sums[ends] - sums[ends - counts]

    def search(self, query: np.ndarray, asked: np.ndarray, top: list[tuple[int, int]], best: int) -> list[tuple[int, int]]:
        """``top`` with this shard's documents merged in: pairs of negative score and id, best first."""
        most = asked[query] * self.highest[query]
        order = np.argsort(-most, kind="stable")
        query, left = query[order], np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for term, rest in zip(query.tolist(), left.tolist()):
            # Documents without any term so far can only score what the other terms give.
            if rest <= 0 or rest < _floor(top, best):
                break
            if term not in self.blocks:
                self.blocks[term] = Blocks(self, self.listed[self.lists[term] : self.lists[term + 1]])
            blocks = self.blocks[term]
            bounds = blocks.bounds(asked)
            order, done, step = np.argsort(-bounds, kind="stable"), 0, 1
            while done < len(order) and bounds[order[done]] >= _floor(top, best):
                taken = order[done : done + step]
                taken = taken[bounds[taken] >= _floor(top, best)]
                documents = blocks.documents[_ranges(blocks.first[taken], blocks.first[taken + 1] - blocks.first[taken])]
                documents = documents[~seen[documents]]
                seen[documents] = True
                score = self.scores(documents, asked)
                good = np.flatnonzero(score >= _floor(top, best))
                good = good[np.lexsort((self.ids[documents[good]], -score[good]))[:best]]
                top = sorted([*top, *zip((-score[good]).tolist(), self.ids[documents[good]].tolist())])[:best]
                done, step = done + step, step * 2
        return top


def _floor(top: list[tuple[int, int]], best: int) -> int:
    """The least score that still counts."""
    return max(1, -top[-1][0]) if len(top) == best else 1


def _weights(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of documents with a term, of all their terms, and the weight of each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                _, place, _, lengths = _postings(part.column(1), vocabulary)
                held += np.bincount(place, minlength=len(vocabulary))
                documents, terms = documents + int((lengths > 0).sum()), terms + int(lengths.sum())
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((at, [-1, -2]))), pa.array(np.concatenate((held[at], [documents, terms])))], ["place", "n"])

    found = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counted = np.zeros(len(vocabulary) + 2, np.int64)
    # The places -2 and -1 are the last two.
    counted[found.column("place").to_numpy()] = found.column("n").to_numpy()
    terms, documents = counted[-2:].tolist()
    return documents, terms, np.floor(1000 * np.log((2 * documents + 2) / (2 * counted[:-2] + 1))).astype(np.int64)


def _matches(docs: DataFrame, queries: pa.Table, best: int) -> DataFrame:
    """Each task's best documents for a group of query texts."""
    flat = queries.column("terms").combine_chunks()
    vocabulary, places = np.unique(flat.flatten().to_numpy().view(np.uint64), return_inverse=True)
    times = queries.column("times").combine_chunks().flatten().to_numpy()
    ends = np.cumsum(flat.value_lengths().to_numpy())
    numbers = queries.column("query").combine_chunks()
    documents, all_terms, weights = _weights(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops: list[list[tuple[int, int]]] = [[] for _ in ends]

        def finish(parts: list[tuple[np.ndarray, ...]]) -> None:
            shard = Shard(*(np.concatenate(column) for column in zip(*parts)), len(vocabulary))
            asked = np.zeros(len(vocabulary), np.int64)
            for number, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
                query = places[start:end]
                asked[query] = times[start:end]
                tops[number] = shard.search(query, asked, tops[number], best)
                asked[query] = 0

        parts: list[tuple[np.ndarray, ...]] = []
        size, terms = 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                owner, place, often, lengths = _postings(part.column(1), vocabulary)
                length = 25 + 75 * lengths * documents // max(1, all_terms)
                gains = weights[place] * (1_000_000_000 * often // (1000 * often + 8 * length[owner]))
                parts.append((owner + size, place, gains, part.column(0).to_numpy()))
                size, terms = size + len(lengths), terms + int(lengths.sum())
                if terms >= SHARD_TERMS:
                    finish(parts)
                    parts, size, terms = [], 0, 0
        if parts:
            finish(parts)
        rows = [(number, doc, -score) for number, top in enumerate(tops) for score, doc in top]
        number, doc, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([numbers.take(pa.array(number, pa.int64())), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["query", "id", "score"])

    return docs.mapInArrow(run, "query long, id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, id_column: str = "doc_id", query_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``best`` documents for each query: its id, ``rank`` from 1, the document's id and ``score``.

    Both tables have a ``text_column``.  Terms are runs of letters, digits and
    characters beyond ASCII, A to Z in lower case.  Equal scores rank by the
    document's id, a whole number; documents that share no term of weight with the
    query are left out.  Null and empty texts match nothing, on either side.
    Documents repeated with their id and text count and rank each time; documents
    without an id are left out.  A query row
    that repeats another one changes nothing; different texts under one id are one
    query with the terms of all.  Other columns are ignored.
    """
    documents = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    texts = queries.where(f"`{text_column}` IS NOT NULL").select(F.col(query_column).alias("_name"), F.col(text_column).alias("text")).distinct()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _terms(batch.column(1))
        owner, terms, times = _counted(np.repeat(np.arange(len(found)), np.diff(found.first)), found.hashes(found.starts, found.ends))
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(terms.view(np.int64)), pa.array(times)], ["_name", "term", "times"])

    schema = T.StructType([texts.schema["_name"], T.StructField("term", T.LongType()), T.StructField("times", T.LongType())])
    counted = map_slices(texts, "text", work, schema).groupBy("_name", "term").agg(F.sum("times").alias("times"))
    listed = counted.groupBy("_name").agg(F.collect_list("term").alias("terms"), F.collect_list("times").alias("times"))
    asked = stored(listed.select(F.monotonically_increasing_id().alias("query"), "*"), "queries")
    groups = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 1) // QUERY_TERMS_AT_ONCE)
    found = None
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).select("query", "terms", "times").toArrow()
        if own.num_rows or found is None:
            matches = _matches(documents, own, best) if own.num_rows else documents.sparkSession.createDataFrame([], "query long, id long, score long")
            found = matches if found is None else found.union(matches)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(asked.select("query", "_name"), "query").select(F.col("_name").alias(query_column), "rank", F.col("id").alias(id_column), "score")
