"""The quality discriminant; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from rollcall.llm.discriminant import Discriminant, fit_discriminant, quality_chances, text_statistics

SYLLABLES = "ba ce di fo gu ha je ki lo mu".split()


def text(pick: random.Random, good: bool) -> str:
    words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(5, 200))]
    if good:
        return " ".join(word + ("." if pick.random() < 0.1 else "") for word in words)
    return " | ".join(words) if pick.random() < 0.5 else " ".join(words[:3] * 30)


def test_density_difference_equals_the_written_out_formula():
    draw = np.random.default_rng(2)
    classes = [draw.normal(size=(50, 3)), draw.normal(1, 2, size=(80, 3))]
    model = Discriminant.from_sums(np.array([50.0, 80.0]), np.stack([c.sum(axis=0) for c in classes]), np.stack([c.T @ c for c in classes]), 0.2)
    spread = np.diag(np.concatenate(classes).var(axis=0) + 1e-6)
    density = []
    for rows in classes:
        covariance = 0.8 * np.cov(rows.T, bias=True) + 0.2 * spread
        away = np.array([0.3, -1, 2]) - rows.mean(axis=0)
        density.append(-0.5 * (away @ np.linalg.inv(covariance) @ away + np.log(np.linalg.det(covariance))))
    assert np.allclose(model.difference(np.array([[0.3, -1, 2]])), density[1] - density[0])


def test_held_out_documents_are_told_apart(spark):
    pick = random.Random(3)
    rows = [(i, text(pick, i % 3 > 0), "x", [0.0], i % 3 > 0) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, statistics array<double>, good boolean").repartition(3)
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "int(good) AS quality", "text AS score")
    labels = labels.union(spark.createDataFrame([(700, None, None), (701, 7, None), (None, 1, None)], labels.schema))
    statistics = text_statistics(docs)
    scores = {r["doc_id"]: r["score"] for r in quality_chances(statistics, fit_discriminant(statistics, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)]
    assert len(scores) == 900 and sum(right) >= 294


def test_texts_without_words_and_missing_classes(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "word"), (4, "word"), (None, "a b")], "doc_id long, text string")
    statistics = text_statistics(docs)
    for labelled, usual in (([], 0.5), ([(4, 1)], 0.75)):
        model = fit_discriminant(statistics, spark.createDataFrame(labelled, "doc_id long, quality int"))
        scores = quality_chances(statistics, model).collect()
        assert sorted((r["doc_id"] or 0, r["score"]) for r in scores) == [(0, usual), (1, 0), (2, 0), (3, 0), (4, usual), (4, usual)]
    assert quality_chances(text_statistics(docs.limit(0)), Discriminant()).count() == 0
