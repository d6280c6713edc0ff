"""Find license notices in documents, with SQL functions alone.

Documents are read in overlapping windows of eight words.  A window's MinHash
bands, least values of its word pairs under several hash functions, retrieve the
notices with a like window.  A notice of five words fills four of the seven word
pairs of a window that holds it, so each band meets with a chance of 4/7 and all
``BANDS`` fail in about one of a thousand cases; longer notices meet more surely.
Texts without the longest words of any notice hold none and are passed over first.
A match counts only if a stretch of the notice's length holds (nearly) all its word pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import small_side, stored

# Usual short notices of common licenses.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Licensed under the BSD License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}

WINDOW_PAIRS = 7
STRIDE = 4
BANDS = 8
CONTAINED = 0.95
# Up to this many notice signatures are put into the filter of the scan.
FILTERED_SIGNATURES = 50_000
# Up to this many words are looked for in texts before these are cut into words.
FILTERED_WORDS = 200

_WORDS = "filter(split(lower({text}), '[^a-z0-9.]+|[.](?![a-z0-9])'), w -> w != '')"
_PAIRS = "CASE WHEN size(words) > 1 THEN transform(sequence(1, size(words) - 1), i -> xxhash64(words[i - 1], words[i])) ELSE array() END"


def _signature(start: str, band: int) -> str:
    return f"array_min(transform(slice(pairs, {start}, {WINDOW_PAIRS}), x -> xxhash64(x, {band})))"


def notice_table(spark: SparkSession) -> DataFrame:
    """The built-in notices: ``license_id`` and ``notice``."""
    return spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts], "license_id string, notice string")


def _worth_reading(docs: DataFrame, known: DataFrame, text_column: str) -> DataFrame:
    """The documents that can hold a notice.

    Each missing word costs a notice at least one word pair, so a match has one of
    the longest words, if these are one more than the pairs that may be missing.
    """
    missing = f"floor({1 - CONTAINED:.6f} * size(array_distinct(pairs)))"
    longest = f"slice(array_sort(array_distinct(words), (a, b) -> length(b) - length(a)), 1, int({missing}) + 1)"
    needed = [row[0] for row in known.select(F.explode(F.expr(longest))).distinct().limit(FILTERED_WORDS + 1).collect()]
    if len(needed) > FILTERED_WORDS:
        return docs
    text = F.lower(text_column)
    return docs.where(reduce(Column.__or__, [F.contains(text, F.lit(word)) for word in needed], F.lit(False)))


def license_notices(docs: DataFrame, notices: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licenses named in documents: id, ``license_id``, ``word`` and ``contained``.

    One row per document and license: the word (from 0) at which the first match
    starts, and the largest part of a notice's word pairs found.  Case and
    punctuation do not count.  Null, empty and one-word texts have none.  Rows that
    repeat an id count as one document.
    ``notices`` has the columns ``license_id`` and ``notice``.
    """
    known = notices.where("notice IS NOT NULL").select("license_id", F.expr(_WORDS.format(text="notice")).alias("words"))
    known = known.select("license_id", "words", F.expr(_PAIRS).alias("pairs")).where("size(pairs) > 0")
    every = f"sequence(1, greatest(1, size(pairs) - {WINDOW_PAIRS - 1}))"
    bands = ", ".join(f"struct({k} AS band, {_signature('s', k)} AS signature)" for k in range(BANDS))
    signed = known.select("license_id", F.expr("array_distinct(pairs)").alias("notice_pairs"), F.size("pairs").alias("length"), F.explode(F.expr(f"array_distinct(flatten(transform({every}, s -> array({bands}))))")).alias("b")).select("license_id", "notice_pairs", "length", "b.*")
    signed = stored(signed, "notices")
    longest = signed.agg(F.coalesce(F.max("length"), F.lit(0))).first()[0]

    docs = _worth_reading(docs, known, text_column)
    words = docs.select(F.col(id_column).alias("_id"), F.expr(_WORDS.format(text=f"`{text_column}`")).alias("words"))
    pairs = words.select("_id", F.expr(_PAIRS).alias("pairs"))
    starts = f"sequence(1, size(pairs), {STRIDE})"
    if signed.count() <= FILTERED_SIGNATURES:
        by_band: dict[int, list[int]] = {}
        for row in signed.select("band", "signature").distinct().collect():
            by_band.setdefault(row["band"], []).append(row["signature"])
        met = " OR ".join(f"{_signature('s', k)} IN ({', '.join(f'{v}L' if v > -(1 << 63) else 'CAST(-9223372036854775808 AS BIGINT)' for v in values)})" for k, values in sorted(by_band.items())) or "false"
        starts = f"filter({starts}, s -> {met})"
    around = f"slice(pairs, greatest(1, s - {longest}), {2 * longest + WINDOW_PAIRS})"
    # A filter on the arrays, also one that explode() implies, would be pushed below the steps
    # that make them and compute a text's words again for each word; hence explode_outer().
    held = f"CASE WHEN size(pairs) > 0 THEN transform({starts}, s -> struct(s - 1 AS word, {around} AS around, array({bands}) AS bands)) END"
    windows = pairs.select("_id", F.explode_outer(F.expr(held)).alias("w")).where("w IS NOT NULL").select("_id", "w.*")
    found = windows.select("_id", "word", "around", F.explode("bands").alias("b")).select("_id", "word", "around", "b.*").join(small_side(signed, 16 * max(1, longest)), ["band", "signature"])
    # The notice may start up to its own length before the window, or anywhere in it.
    place, stretch = f"least(word + 1, {longest + 1})", f"length + length div {int(1 / (1 - CONTAINED))}"
    part = f"size(array_intersect(slice(around, t, {stretch}), notice_pairs)) / size(notice_pairs)"
    best = f"array_max(transform(sequence(greatest(1, {place} - length), least(size(around), {place} + {WINDOW_PAIRS - 1})), t -> struct({part} AS contained, {place} - t AS back)))"
    matched = found.select("_id", "license_id", "word", F.expr(best).alias("best")).where(F.col("best.contained") >= CONTAINED)
    return matched.groupBy(F.col("_id").alias(id_column), "license_id").agg(
        F.min(F.col("word") - F.col("best.back")).cast("int").alias("word"), F.max("best.contained").alias("contained")
    )
