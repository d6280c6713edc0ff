"""Runs of repeated phrases against a plain search; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from rollcall.llm.word_runs import find_runs, word_runs
from rollcall.llm.words import mix


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every longest stretch that holds its smallest period four times or more."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + n for s, n, p in found if period % p == 0)
            if end > start and length >= 4 * period and not inside:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_plain_search():
    pick = random.Random(1)
    for _ in range(1500):
        words: list[int] = []
        while len(words) < 70:
            phrase = [pick.randrange(3) for _ in range(pick.randint(1, 9))]
            words += (phrase * pick.randint(1, 9))[: pick.randint(1, 60)]
        words = words[: pick.choice([0, 1, 4, 20, 70])]
        found = find_runs(mix(np.array(words, np.uint64) + np.uint64(1)))
        assert [tuple(run) for run in found.tolist()] == plain_runs(words)


def test_very_repetitive_words_take_few_steps():
    assert find_runs(np.zeros(300_000, np.uint64)).tolist() == [[0, 300_000, 1]]
    # A sequence without any cube, so no run holds its period four times.
    thue_morse = np.array([bin(i).count("1") % 2 for i in range(1 << 16)], np.uint64)
    assert len(find_runs(mix(thue_morse + np.uint64(1)))) == 0


def test_documents_lose_all_but_one_period(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "la " * 5, 5: "la la\tla\nla la  la end", 6: "x a b a b a b a b a y", 7: "é　ö " * 6, 8: "one two  three", 9: "la la"}
    rows = [(k, t, [0], "c") for k, t in texts.items()] + [(5, texts[5], [0], "c"), (None, "go go go go go go", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>, collapsed string").coalesce(1)
    found = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in word_runs(docs).collect()]
    fifth = (5, [(0, 6, 1)], "la end")
    assert found == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "la la la la la"), fifth, (6, [(1, 9, 2)], "x a b y"),
        (7, [(0, 6, 1)], "é　ö"), (8, [], "one two three"), (9, [], "la la"), fifth, (None, [(0, 6, 1)], "go"),
    ]
    assert word_runs(docs.limit(0)).count() == 0
