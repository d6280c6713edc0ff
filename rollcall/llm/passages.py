"""Find passages that repeat in other documents, word for word or with one edit.

A passage is a stretch of ``PASSAGE_WORDS`` words or more.  Two of them also match if
one word in ``PASSAGE_WORDS`` is changed, missing or added, which is where the
similarity of their five-word shingles falls to 0.8.

All stretches of ``RUN_WORDS`` words whose least hash of a few words lies at the same
place form a compact window: those starts belong to the subtree of that place in the
Cartesian tree of the hashes.  Equal stretches have equal least hashes.  So documents
meet by the hashes of their windows, and where windows have met, their intervals are
joined on the content of each stretch they cover.  Of the documents that hold a
stretch, the shortest is its source.  As every stretch finds its own source, a
document that holds only a part of a passage hides nothing.

Documents that are read together first find each other there.  Only one of those with
an equal hash then looks for others, so a stretch that very many documents have is
shuffled once for each slice of text, not for each document.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import small_side, stored
from rollcall.llm.words import Texts, map_slices, mix
from rollcall.operators.joins import broadcast_if_bounded

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSAGE_WORDS = 50
# Of 50 words with one edit, at least this many stand together unchanged.
RUN_WORDS = PASSAGE_WORDS // 2
SEED_WORDS = 8
# How many words next to an edit, on its longer side, a passage may have: looked at in parts.
NEAR_WORDS = (range(25, 37), range(37, 43), range(43, 46), range(46, 48), range(48, 49))
# Bytes that a row of two numbers takes in the hash table of a broadcast join.
HASHED_ROW = 64

_ODD = 0xD1342543DE82EF95
_STRETCH = T.StructType([T.StructField("_doc", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType()), T.StructField("key", T.LongType()), T.StructField("other", T.LongType())])
# The words next to a stretch, from left to right.
_AROUND = ("before2", "before", "after", "after2")


def least_places(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of every stretch of ``width`` hashes within a text, and the place of its least hash.

    Equal hashes count from the left.  Starts with one place are its compact window.
    """
    bits = np.uint64(max(20, int(len(hashes)).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    start = _ranges(first[:-1], np.maximum(np.diff(first) - width + 1, 0))
    return start, (least[start] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of ``counts`` from ``starts``, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Stretches:
    """The words of some texts, the hash of any stretch of them and their compact windows."""

    def __init__(self, column: pa.Array):
        texts = Texts(column, lower=True)
        self.first = texts.first
        self.counts = np.diff(texts.first)
        words = texts.hashes(texts.starts, texts.ends)
        powers = np.ones((2, len(words) + 1), np.uint64)
        powers[0, 1:], powers[1, 1:] = _ODD, pow(_ODD, -1, 1 << 64)
        powers, self.shift = np.cumprod(powers, axis=1, dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)))

    def key(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for equal words, whatever white space stands between them."""
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every run, and that of the seed at its least hash."""
        counts = np.maximum(self.counts - SEED_WORDS + 1, 0)
        seed = _ranges(self.first[:-1], counts)
        start, place = least_places(self.key(seed, seed + SEED_WORDS), np.concatenate(([0], np.cumsum(counts))), RUN_WORDS - SEED_WORDS + 1)
        return seed[start], seed[place]

    def word(self, place: np.ndarray, owner: np.ndarray) -> pa.Array:
        """A short hash of the word at each place; null outside of the owner's text."""
        outside = (place < self.first[owner]) | (place >= self.first[owner + 1])
        at = np.where(outside, 0, place)
        return pa.array(self.key(at, at + 1).astype(np.uint32).view(np.int32), mask=outside)

    def owner(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word, side="right") - 1


def _number(words: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """A document's number: shorter documents first, then by a hash of their ids."""
    return np.minimum(words, (1 << 20) - 1) << 43 | hashed & ((1 << 43) - 1)


def _rows(doc: np.ndarray, start: np.ndarray, size: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    """Stretches with ``other``: the first document here with the same key, or, for that one, the last."""
    order = np.lexsort((doc, key))
    ordered = key[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(key)])
    sizes = np.diff(np.append(first, len(key)))
    least, most = (np.repeat(doc[order[at]], sizes) for at in (first, first + sizes - 1))
    other = np.empty(len(key), np.int64)
    other[order] = np.where(least < doc[order], least, most)
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((doc, start, size, key.view(np.int64), other), types)], _STRETCH.names)


def _seeds(docs: DataFrame) -> DataFrame:
    """The seed of every compact window, and each whole text with its ``_id``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Stretches(batch.column(2))
        number = _number(texts.counts, batch.column(1).to_numpy())
        long = np.flatnonzero(texts.counts >= PASSAGE_WORDS)
        whole = _rows(number[long], np.zeros(len(long)), texts.counts[long], texts.key(texts.first[long], texts.first[long + 1]))
        # Copies of a text that is here too need no seeds.
        compared = np.zeros(len(number), bool)
        compared[long] = whole.column("other").to_numpy() >= number[long]
        start = np.unique(texts.windows()[1])
        start = start[compared[texts.owner(start)]]
        owner = texts.owner(start)
        seeds = _rows(number[owner], start - texts.first[owner], np.full(len(owner), SEED_WORDS), texts.key(start, start + SEED_WORDS))
        ids = pa.concat_arrays([batch.column(0).take(pa.array(long)), pa.nulls(len(owner), batch.column(0).type)])
        columns = [pa.concat_arrays(pair) for pair in zip(whole.columns, seeds.columns)]
        return pa.RecordBatch.from_arrays([ids, *columns], ["_id", *_STRETCH.names])

    return map_slices(docs, "text", work, T.StructType([docs.schema["_id"], *_STRETCH]))


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose key several documents have, with the first of these as ``source``.

    A row that knows an earlier document takes it as its source and is not shuffled.
    """
    columns = ("_doc", "start", "size")
    settled = rows.where("other < _doc").select(*columns, F.col("other").alias("source"))
    same = Window.partitionBy("key")
    open_rows = rows.where("other >= _doc").select(*columns, "key", (F.col("other") > F.col("_doc")).alias("met"))
    seen = open_rows.select(*columns, "met", F.min("_doc").over(same).alias("source"), F.max("_doc").over(same).alias("last"))
    return settled.union(seen.where("met OR source < last").select(*columns, "source"))


def _repeated(rows: DataFrame) -> DataFrame:
    """The rows whose key an earlier document has too, with that ``source``."""
    return _shared(rows).where("source < _doc")


def _with_places(docs: DataFrame, names: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents of ``rows``, whose starts become a list; only their texts are shuffled, if any."""
    places = stored(rows.groupBy("_doc").agg(F.collect_list("start").alias("places")).join(names, "_doc"), "places")
    some = docs.join(small_side(places.select("_id").distinct(), HASHED_ROW), "_id", "left_semi")
    return some.join(places, "_id").select("_doc", "text", "places")


def _given(batch: pa.RecordBatch, texts: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the documents, and text and listed place in it."""
    number, lists = batch.column(0).to_numpy(), batch.column(2)
    # Of rows with one id but different texts, only that with the counted length has these places.
    right = _number(texts.counts, np.zeros(len(number), np.int64)) >> 43 == number >> 43
    owner = np.repeat(np.arange(len(number)), lists.value_lengths().to_numpy())
    place = lists.flatten().to_numpy()
    return number, owner[right[owner]], place[right[owner]]


def _stretches(docs: DataFrame) -> DataFrame:
    """The stretches that may be shared: all of ``PASSAGE_WORDS`` words, and all runs.

    ``places`` lists the seeds that other documents have.  A stretch can only be
    shared if the seeds of all its runs are.  Runs serve to find edits and come with
    the two words before and after them.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Stretches(batch.column(1))
        number, given, places = _given(batch, texts)
        start, seed = texts.windows()
        met = np.zeros(len(texts.sums), bool)
        met[places + texts.first[given]] = True
        start = start[met[seed]]
        # Regions are rows of consecutive runs within a text.
        owner = texts.owner(start)
        new = np.flatnonzero(np.append(True, (np.diff(start) > 1) | (np.diff(owner) > 0)))[: len(start)]
        runs = np.diff(np.append(new, len(start)))
        left = np.repeat(new + runs, runs) - np.arange(len(start))
        whole = left > PASSAGE_WORDS - RUN_WORDS
        rows = []
        for at, by, size in ((start[whole], owner[whole], PASSAGE_WORDS), (start, owner, RUN_WORDS)):
            rows.append(_rows(number[by], at - texts.first[by], np.full(len(at), size), texts.key(at, at + size)))
        none = pa.nulls(int(whole.sum()), pa.int32())
        words = (pa.concat_arrays([none, texts.word(place, owner)]) for place in (start - 2, start - 1, start + RUN_WORDS, start + RUN_WORDS + 1))
        columns = [pa.concat_arrays(pair) for pair in zip(*(part.columns for part in rows))]
        return pa.RecordBatch.from_arrays([*columns, *words], [*_STRETCH.names, *_AROUND])

    return map_slices(docs, "text", work, T.StructType([*_STRETCH, *(T.StructField(name, T.IntegerType()) for name in _AROUND)]))


def _forks(runs: DataFrame) -> DataFrame:
    """Where an edit may follow or precede a run: ``start`` is 64 times the run's, plus 2 if behind it, plus ``gap``.

    There another document goes on differently, but with the same word after the
    edit.  ``gap`` is 1 if this document has a word at the edit, and 0 if not.
    """
    apart = {side: F.coalesce(F.min(side) < F.max(side), F.lit(False)).alias(f"{side}_differs") for side in ("before", "after")}
    keys = stored(runs.groupBy("key").agg(*apart.values()).where("before_differs OR after_differs"), "forks")
    sides = """stack(4, before_differs, 0, before, CAST(NULL AS INT), before_differs, 1, before2, before,
        after_differs, 2, after, CAST(NULL AS INT), after_differs, 3, after2, after) AS (may, side, next, edit)"""
    forks = runs.join(small_side(keys, HASHED_ROW), "key").selectExpr("_doc", "start", "key", sides).where("may AND next IS NOT NULL")
    forks = stored(forks.select("_doc", (64 * F.col("start") + F.col("side")).alias("start"), F.expr("xxhash64(key, side div 2, next)").alias("key"), "edit"), "sides")
    met = forks.groupBy("key").agg(F.count("edit").alias("longer"), F.count("*").alias("all"), (F.min("edit") < F.max("edit")).alias("changed"))
    met = stored(met.where("longer > 0 AND (longer < all OR changed)").select("key"), "met")
    return forks.join(small_side(met, HASHED_ROW), "key", "left_semi").select("_doc", "start")


def _edited(docs: DataFrame, whole: bool) -> DataFrame:
    """Stretches around one edit: shared runs with what stands behind or before the next word.

    ``places`` lists where another document goes on differently, as ``_forks`` has it,
    and, as 64 times their starts plus 4, the whole stretches that an earlier document
    has.  Those are found already, and their first holder stands for them as a source.
    The key leaves out the word at the edit, so it is equal whether that was changed
    or one document has a word more; ``gap`` tells if this one has a word there.

    Unless ``whole``, there is one row for each part of ``NEAR_WORDS``, with the words
    that all its stretches have; ``start`` is then the place plus 8 times the part's
    number from 1, for which the whole stretches can be asked next.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Stretches(batch.column(1))
        number, owners, places = _given(batch, texts)
        starts = places // 64 + texts.first[owners]
        held = np.zeros(len(texts.sums), bool)
        held[starts[places % 8 == 4]] = True
        parts = []

        def add(at: np.ndarray, near: int, far: int, part: int) -> np.ndarray:
            """Adds the rows of some places, unless ``part`` is -1; returns which of them have a stretch to look for."""
            owner, behind, gap = owners[at], places[at] % 4 >= 2, places[at] % 2
            edit = np.where(behind, starts[at] + RUN_WORDS, starts[at] - gap)
            left, right = edit - np.where(behind, near, far), edit + gap + np.where(behind, far, near)
            fits = (left >= texts.first[owner]) & (right <= texts.first[owner + 1])
            if near + far == PASSAGE_WORDS - 1:
                fits[fits] = ~(held[left[fits]] | (gap[fits] == 0) & held[left[fits] - 1])
            if part >= 0:
                owner, gap, left, edit, right = (column[fits] for column in (owner, gap, left, edit, right))
                key = mix(texts.key(left, edit) * np.uint64(_ODD) + texts.key(edit + gap, right))
                start = places[at][fits] + 8 * part if part else left - texts.first[owner]
                parts.append((number[owner], start, right - left, key.view(np.int64), gap))
            return fits

        for part, nears in enumerate(NEAR_WORDS, start=1):
            if whole:
                at = np.flatnonzero((places % 8 < 4) & (places // 8 % 8 == part))
                for near in nears:
                    add(at, near, PASSAGE_WORDS - 1 - near, 0)
            else:
                at = np.flatnonzero(places % 8 < 4)
                needed = np.any([add(at, near, PASSAGE_WORDS - 1 - near, -1) for near in nears], axis=0)
                add(at[needed], nears[0], PASSAGE_WORDS - 1 - nears[-1], part)
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(zip(*parts), types)], ["_doc", "start", "size", "key", "gap"])

    return map_slices(docs, "text", work, "_doc long, start int, size int, key long, gap int")


def _with_edit(rows: DataFrame) -> DataFrame:
    """The rows whose key several documents have, with the first of these that differs at the edit as ``source``.

    Without a word at the edit in either document, there is none.
    """
    least = [F.min(F.when(F.col("gap") >= gap, F.col("_doc"))).alias(name) for gap, name in ((0, "any"), (1, "longer"))]
    keys = rows.groupBy("key").agg(*least, F.max("_doc").alias("last")).where("any < last AND longer IS NOT NULL").drop("last")
    met = rows.join(small_side(stored(keys, "edits"), HASHED_ROW), "key")
    return met.select("_doc", "start", "size", F.expr("IF(gap = 1, any, longer)").alias("source"))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _joined(rows: DataFrame) -> DataFrame:
    """Repeated stretches as passages; those at most one word apart are one, with its first source."""
    order = Window.partitionBy("_doc").orderBy("start", "size", "source")
    end = F.col("start") + F.col("size")
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.select("*", end.alias("end"), F.coalesce((F.col("start") > reach + 1).cast("int"), F.lit(1)).alias("new"))
    numbered = marked.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_doc", "passage").agg(
        F.min("start").cast("long").alias("start_word"), F.max("end").cast("long").alias("end_word"), F.min_by("source", F.struct("start", "size", "source")).alias("source")
    )


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages that a shorter document has too: id, ``start_word``, ``end_word``, ``source_id``.

    Of the documents that share a stretch, the one with the fewest words (then the
    least by a hash of its id) is its source and keeps it; each other one has rows
    with the word positions, end exclusive.  A passage made of stretches from several
    sources names the first.  Of equal texts, one is compared with the others.  Case
    and white space do not count.  Null texts and texts of fewer than
    ``PASSAGE_WORDS`` words have no passage; rows without an id are left out.  Rows
    that repeat an id with its text are one document.
    """
    docs = docs.select(F.col(id_column).alias("_id"), F.xxhash64(id_column).alias("_hash"), F.col(text_column).alias("text")).where("_id IS NOT NULL")
    seeds = stored(_seeds(docs), "seeds")
    whole = seeds.where("_id IS NOT NULL")
    names, docs = whole.select("_id", "_doc").distinct(), docs.drop("_hash")
    copies = stored(_repeated(whole).distinct(), "copies")
    seeds = seeds.where("_id IS NULL").join(small_side(copies.select("_doc"), HASHED_ROW), "_doc", "left_anti")
    stretches = stored(_stretches(_with_places(docs, names, _shared(seeds))), "stretches")
    exact = stored(_repeated(stretches.where(F.col("size") == PASSAGE_WORDS)), "exact")
    forks = stored(_forks(stretches.where(F.col("size") == RUN_WORDS)), "forks")
    for whole in (False, True):
        held = exact.select("_doc", 64 * F.col("start") + 4).join(small_side(forks.select("_doc").distinct(), HASHED_ROW), "_doc", "left_semi")
        edited = _with_edit(stored(_edited(_with_places(docs, names, forks.union(held)), whole), "edited"))
        forks = edited if whole else stored(edited.select("_doc", "start"), "forks")
    found = copies.union(exact).union(edited.where("source < _doc"))
    named = _joined(found).join(names.withColumnRenamed("_id", id_column), "_doc").join(names.toDF("source_id", "source"), "source")
    return named.select(id_column, "start_word", "end_word", "source_id")


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without passages that a shorter document keeps.

    Documents of which nothing is left go; all others keep their columns.
    """
    # A name that no column of the documents has.
    own = "_" * max(map(len, docs.columns)) + "spans"
    spans = repeated_passages(docs, id_column, text_column).groupBy(id_column).agg(F.collect_list(F.struct("start_word", "end_word")).alias(own))
    names, at = docs.columns, docs.columns.index(text_column)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, keep = batch.column(at).to_pylist(), []
        for row, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            if spans:
                texts[row] = _without(texts[row], _merged([(s["start_word"], s["end_word"]) for s in spans]))
            keep.append(not spans or bool(texts[row]))
        columns = list(batch.columns)[:-1]
        columns[at] = pa.array(texts, columns[at].type)
        return pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep, pa.bool_()))

    joined = docs.join(broadcast_if_bounded(stored(spans, "spans")), id_column, "left").select(*docs.columns, own)
    return map_slices(joined, text_column, work, docs.schema)


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given word spans and the white space after each."""
    texts = Texts(pa.array([text]))
    data, parts, done = text.encode(), [], 0
    for start, end in spans:
        parts.append(data[done : texts.starts[start]])
        done = texts.starts[end] if end < len(texts.starts) else len(data)
    return b"".join([*parts, data[done:]]).decode().strip()
