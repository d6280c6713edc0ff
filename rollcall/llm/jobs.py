"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and works on the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import packing, quality, search, sharding
from rollcall.llm.discriminant import fit_discriminant, quality_chances, text_statistics
from rollcall.llm.licenses import license_notices, notice_table
from rollcall.llm.near_copies import near_copies
from rollcall.llm.passages import repeated_passages
from rollcall.llm.personal_data import SpanModel, find_personal_data
from rollcall.llm.pieces import piece_scores, segment
from rollcall.llm.ranked import ranked_documents
from rollcall.llm.tables import stored
from rollcall.llm.token_counts import count_through_edits

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _vocabulary(RANKS))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 40 shards of nearly equal size, equal texts side by side.

    A document's size is the UTF-8 bytes of its text and 16 for its header.
    """
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    key = F.shiftleft("text_crc32", 31).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 31) - 1)))
    sharded = sharding.shard_by_size(sized, F.col("size"), key)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it stays."""
    docs = _table(spark, root, "documents")
    return quality.judge(docs, quality.train(docs, _table(spark, root, "labels")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and secrets in each document, as counts and spans."""
    return find_personal_data(_table(spark, root, "documents"), SpanModel.train())


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_copies(_table(spark, root, "documents"))


def passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that a shorter document has too."""
    return repeated_passages(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best BM25 matches of every fiftieth document among all documents."""
    docs = _table(spark, root, "documents")
    return search.best_matches(docs, docs.where("doc_id % 50 = 0"))


def edited_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document before and after its repeated lines are deleted."""
    return count_through_edits(_table(spark, root, "documents"), _vocabulary(RANKS))


def documents_with_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents."""
    return license_notices(_table(spark, root, "documents"), notice_table(spark))


def piece_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """The three best segmentations of each document, as counts and checksums."""
    docs, model = _table(spark, root, "documents"), _vocabulary(PIECES)
    found = segment(docs, model, piece_scores(docs, model))
    return found.select("doc_id", "rank", "score", F.expr("octet_length(ids) div 4").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "lossless")


# From this chance on a document counts as good.
GOOD_CHANCE = 0.3


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is good, learned from four fifths of the labels.

    ``held_out`` marks the other fifth, chosen by a checksum of the id, on which
    the scores can be tested.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    statistics = stored(text_statistics(_table(spark, root, "documents")), "statistics")
    model = fit_discriminant(statistics, _table(spark, root, "labels").where(~held_out))
    scored = quality_chances(statistics, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_CHANCE).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-scoring documents for each benchmark item: where its text may have leaked to."""
    return ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
