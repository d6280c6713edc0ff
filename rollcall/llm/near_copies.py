"""Join texts whose word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  From each set of shingles, a run samples a few
by a hash that all sets share; each sampled shingle starts a path, and from each
path the set goes on to further shingles by a hash of the path.  Similar sets
sample the same shingles and meet at the end of a path.  Buckets of a few texts
are compared pair by pair.  A larger bucket is split by going one shingle
further.  Buckets that are still large hold groups of similar texts; they are cut
into blocks, and each two blocks are compared in a task of their own, which
returns counts of links and not the links.  Runs repeat until a pair at the
threshold is missed about once in a thousand times, also in buckets that were split.

Every pair that meets is verified on the full sets.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.components import components
from rollcall.llm.tables import small_side, stored
from rollcall.llm.words import Texts, map_slices, mix, shingle_lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILARITY = 0.8
RUNS = 15
BRUTE_FORCE = 8
BLOCK = 1024


def _sample(hashes: np.ndarray, paths: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Which of the shingles the paths go on to; equal for equal shingle and path."""
    return (((hashes ^ paths) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(11)).astype(np.float64) < chance * float(1 << 53)


def _paths(hashes: np.ndarray, first: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends of the paths of one run: text, path of two and path of three shingles.

    A text of n shingles goes on to each with a chance of 1 / (0.8 n).  Paths
    that find no third shingle have 0 there.
    """
    counts = np.diff(first)
    chance = 1 / (SIMILARITY * np.maximum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), counts)
    seed = mix(np.array([run + 1], np.uint64))[0]
    at = np.flatnonzero(_sample(hashes, seed, chance[owner]))
    texts, paths = owner[at], mix(hashes[at] ^ seed)

    def further(texts: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each path that goes on: its index, and the longer path."""
        size = counts[texts]
        came = np.repeat(np.arange(len(texts)), size)
        place = np.arange(len(came)) + np.repeat(first[texts] - np.cumsum(size) + size, size)
        chosen = np.flatnonzero(_sample(hashes[place], paths[came], chance[texts[came]]))
        return came[chosen], mix(paths[came[chosen]] * np.uint64(3) + hashes[place[chosen]])

    came, second = further(texts, paths)
    texts = texts[came]
    came, third = further(texts, second)
    ended = np.setdiff1d(np.arange(len(texts)), came)
    return np.concatenate((texts[came], texts[ended])), np.concatenate((second[came], second[ended])), np.concatenate((third, np.zeros(len(ended), np.uint64)))


def distinct_shingles(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles without repeats, and each text's first index in them."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(first)))


def _signed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document: ``_id``, a digest of its text, the number of different shingles and its paths.

    Texts of fewer than five words have no shingle and thus no path.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = distinct_shingles(*Texts(batch.column(2), lower=True).shingles())
        parts = [_paths(hashes, first, run) for run in range(RUNS)]
        owner, second, third = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(first)))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(paths[order].view(np.int64))) for paths in (second, third)]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(first)), *lists], ["_id", "_text", "_size", "second", "third"])

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("_id", docs.schema[id_column].dataType), T.StructField("_text", T.StringType()), T.StructField("_size", T.LongType()), T.StructField("second", longs), T.StructField("third", longs)])
    return map_slices(docs.select(id_column, F.md5(F.col(text_column)).alias("_text"), text_column), text_column, work, schema)


def _met(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare among the few texts that share a ``path``, and the ends in large buckets."""
    counts = ends.groupBy("path").agg(F.count("*").alias("_count")).where("_count > 1")
    shared = stored(ends.join(counts, "path"), "paths")
    few = shared.where(F.col("_count") <= BRUTE_FORCE).select("path", "_id", "_size")
    pairs = few.join(few.select("path", F.col("_id").alias("b"), F.col("_size").alias("b_size")), "path")
    alike = F.least("_size", "b_size") >= SIMILARITY * F.greatest("_size", "b_size") - 1
    return pairs.where((F.col("_id") < F.col("b")) & alike).select(F.col("_id").alias("a"), "b"), shared.where(F.col("_count") > BRUTE_FORCE)


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each set at ``left`` has in common with each at ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((len(left), len(right)), np.float32), 2048
    for start in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held[left] @ held[right].T
    return common


def block_links(sets: list[np.ndarray], buckets: list[np.ndarray], bucket: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per set, its links between ``left`` and ``right``, and the first set that links lead to.

    Sets that share several buckets are compared in the least of these only.
    ``left`` and ``right`` are either the same places or have none in common.
    """
    sizes = np.array([len(s) for s in sets])
    common = _common(sets, left, right)
    linked = common >= SIMILARITY * (sizes[left][:, None] + sizes[right] - common)
    linked &= _common([b[b < bucket] for b in buckets], left, right) == 0
    linked &= left[:, None] != right
    counts, first = np.zeros(len(sets), np.int64), np.arange(len(sets))
    counts[right] = linked.sum(axis=0)
    counts[left] = linked.sum(axis=1)
    while True:
        before = first.copy()
        first[right] = np.minimum(first[right], np.where(linked, first[left][:, None], len(sets)).min(axis=0))
        first[left] = np.minimum(first[left], np.where(linked, first[right], len(sets)).min(axis=1))
        if (first == before).all():
            return counts, first


def _linked_in_blocks(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within large buckets: per text and two blocks, ``n`` links and a text ``b`` of its class.

    ``large`` has the texts' ``path`` and its ``_count``; ``sets`` their shingles and ``buckets``.
    """
    blocks = F.ceil(F.col("_count") / BLOCK)
    cut = large.select("_id", "path", blocks.alias("blocks"), F.pmod(F.xxhash64("_id", "path"), blocks).alias("block"))
    dealt = cut.select("_id", "path", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    dealt = dealt.select("_id", "path", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        path, low, high = key
        left, right = (np.flatnonzero(own["block"] == k) for k in (low, high))
        if not len(left) or not len(right):
            return pd.DataFrame({"_id": own["_id"][:0], "b": own["_id"][:0], "n": []})
        counts, first = block_links(list(own["shingles"]), list(own["buckets"]), path, left, right)
        found = pd.DataFrame({"_id": own["_id"], "b": own["_id"].to_numpy()[first], "n": counts})
        return found[counts > 0]

    kind = large.schema["_id"].dataType
    schema = T.StructType([T.StructField("_id", kind), T.StructField("b", kind), T.StructField("n", T.LongType())])
    return dealt.join(sets, "_id").groupBy("path", "low", "high").applyInPandas(compare, schema)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``class_id``, ``n_links`` and ``n_copies``.

    Documents of equal text, and those joined by links of similar texts, form a
    class; ``class_id`` is the least id in it.  ``n_links`` counts the other texts
    that the document's text is similar to, ``n_copies`` the documents with
    exactly its text.  Case does not count for similarity.  Null texts are each
    in a class of their own, as are documents without an id.
    """
    signed = stored(_signed(docs.where(F.col(text_column).isNotNull() & F.col(id_column).isNotNull()), id_column, text_column), "signed")
    texts = stored(signed.groupBy("_text").agg(F.min(F.struct("_id", "_size", "second", "third")).alias("t"), F.count("*").alias("n_copies")).select("_text", "t.*", "n_copies"), "texts")
    ends = texts.select("_id", "_size", F.explode(F.arrays_zip("second", "third")).alias("p")).select("_id", "_size", "p.*")
    near, large = _met(ends.select("_id", "_size", F.col("second").alias("path")).distinct())
    large = large.select("_id", F.col("path").alias("second"))
    deeper, large = _met(ends.where("third != 0").join(large, ["_id", "second"]).select("_id", "_size", F.col("third").alias("path")).distinct())
    pairs = stored(near.union(deeper).distinct(), "pairs")

    buckets = large.groupBy("_id").agg(F.collect_list("path").alias("buckets"))
    involved = pairs.select(F.col("a").alias(id_column)).union(pairs.select("b")).union(buckets.select("_id")).distinct()
    sets = shingle_lists(docs.join(small_side(involved, 16), id_column, "left_semi"), id_column, text_column).dropDuplicates(["_id"])
    sets = stored(sets.select("_id", F.array_distinct("shingles").alias("shingles")).join(buckets, "_id", "left"), "sets")
    both = pairs.join(sets.toDF("a", "x", "x_buckets"), "a").join(sets.toDF("b", "y", "y_buckets"), "b")
    both = both.where(~F.coalesce(F.arrays_overlap("x_buckets", "y_buckets"), F.lit(False)))
    both = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("common"))
    links = stored(both.where(F.col("common") >= SIMILARITY * (F.col("total") - F.col("common"))).select("a", "b"), "similar")
    grouped = stored(_linked_in_blocks(large, sets), "grouped")

    degrees = links.select(F.explode(F.array("a", "b")).alias("_id"), F.lit(1).alias("n")).union(grouped.select("_id", "n")).groupBy("_id").agg(F.sum("n").alias("n_links"))
    links = links.union(grouped.where("_id != b").select("_id", "b"))
    found = texts.select("_text", "_id", "n_copies").join(components(links), "_id", "left").join(degrees, "_id", "left")
    found = found.select("_text", F.coalesce("_class", "_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    known = signed.select("_id", "_text").join(found, "_text").select(F.col("_id").alias(id_column), "class_id", "n_links", "n_copies")
    alone = docs.where(F.col(text_column).isNull() | F.col(id_column).isNull()).select(id_column, F.col(id_column).alias("class_id"), F.lit(0).cast("long"), F.lit(1).cast("long"))
    return known.union(alone)


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that are near copies of another: each class keeps its least id."""
    copies = near_copies(docs, id_column, text_column).where(F.col("class_id") != F.col(id_column)).select(id_column)
    return docs.join(small_side(stored(copies, "copies"), 16), id_column, "left_anti").select(*docs.columns)
