"""Ranked search against scoring every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rollcall.llm import ranked
from rollcall.llm.ranked import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(docs: list[tuple], queries: list[tuple], best: int) -> list[tuple]:
    counted = [(doc, terms(text)) for doc, text in docs]
    documents, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = []
    for name, text in queries:
        scores = []
        for doc, own in counted:
            m = 25 + 75 * sum(own.values()) * documents // max(1, length)
            score = sum(
                times * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * m))
                for term, times in terms(text).items() if term in own
            )
            scores += [(-score, doc)] if score > 0 else []
        found += [(name, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard", [ranked.SHARD_TERMS, 300])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked, "SHARD_TERMS", shard)
    monkeypatch.setattr(ranked, "BLOCK_DOCUMENTS", 3)
    pick = random.Random(4)
    words = [f"{a}{b}" for a in "ab Ça é9 Zz q".split() for b in range(30)]

    def text(size: int) -> str:
        return pick.choice([" ", ", ", "\n"]).join(words[min(int(pick.expovariate(0.03)), len(words) - 1)] for _ in range(size))

    docs = [(i, text(pick.choice([1, 5, 40]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (303, docs[7][1]), (304, docs[7][1]), (305, text(5000))]
    queries = [(i, text(12)) for i in range(25)] + [(25, None), (26, "?"), (27, docs[7][1]), (28, "unheardof"), (29, "ab1 AB1 ab1")]
    rows = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, id string, score int").repartition(3)
    asked = spark.createDataFrame([(*row, 0) for row in [*queries, queries[0]]], "item_id long, text string, query int")
    found = sorted(tuple(row) for row in ranked_documents(rows, asked, best=4).collect())
    assert found == plain_ranking(docs, queries, 4)


def test_empty_tables_give_no_match(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_documents(docs.limit(0), queries).count() == 0
    assert ranked_documents(docs, queries.limit(0)).count() == 0
