"""Corpus operators on small tables with odd rows, against brute-force versions.

All texts, addresses, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import near_copies as near_copies_module
from rollcall.llm import licenses, packing, passages, pieces, quality, sharding
from rollcall.llm.near_copies import keep_one_of_each, near_copies
from rollcall.llm.personal_data import SpanModel, base_spans, find_personal_data, redact, redacted
from rollcall.llm.pieces import PieceLattice, decode, piece_scores, segment
from rollcall.llm.token_counts import CountedText, count_through_edits, repeated_lines
from rollcall.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, lang string, kept string, `_id` string"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r s t lla mbo nti rre sto".split()]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, passage = prose(1, 120), prose(2, 60)
    edited = base.split()
    edited[50] = "changed"
    found = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: base, 5: base, 6: " ".join(edited), 7: prose(3, 4000)}
    found |= {8: f"{prose(4, 80)}\n{passage}", 9: f"{passage}\n{prose(5, 30)}", 10: "é日本 x  y　z " * 5, 11: "line a\nline a\nline b\n\nline a"}
    return found | {k: prose(k, 40 + k) for k in range(50, 60)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns named like the operators' own."""
    return spark.createDataFrame([(k, t, "en", "x", "y") for k, t in texts.items()], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_fills_sequences_without_gaps(docs, empty, texts):
    rows = packing.pack_documents(docs, ranks(), capacity=256).toPandas()
    encoder = Encoder(ranks())
    for doc, own in rows.groupby("doc_id"):
        own = own.sort_values("piece")
        assert own["length"].sum() == len(encoder.ids(texts[doc] or "")) + 1
        assert (own["length"].iloc[1:] == 256).all()
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    assert set(rows["doc_id"]) == set(texts)
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["length"].sum() <= 256
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    assert packing.pack_documents(empty, ranks()).count() == 0


def test_slack_packing_finds_perfect_fits():
    cut = random.Random(5)
    lengths = []
    for _ in range(200):
        a, b = sorted(cut.sample(range(1, 100), 2))
        lengths += [a, b - a, 100 - b]
    cut.shuffle(lengths)
    bins, _ = packing.slack_packing(np.array(lengths), 100)
    assert bins.max() + 1 <= 201
    assert sorted(packing.fullest([3, 5, 7], {3: 1, 5: 2, 7: 1}, 13)) == [3, 5, 5]
    assert packing.fullest([9], {9: 1}, 5) == []


def test_ids_equal_those_of_the_tokenizer_library(texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    space = " " * 30_000
    long = [space, f"a{space}b", f"a\n{space}\t<|endoftext|>", f"{space}é{space[1:]}\n.", f"<|endoftext|>{space}'s"]
    for text in [*texts.values(), *long, "a<|endoftext|>b", "I'll  's\n\n x"]:
        assert Encoder(ranks()).ids(text or "").tolist() == reference.encode(text or "", add_special_tokens=False).ids


def test_a_million_spaces_have_the_ids_of_the_tokenizer_library():
    from tokenizers import Tokenizer

    text = f"a{' ' * 1_000_000}b"
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert Encoder(ranks()).ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_edits_of_longer_texts_encode_proportionally_more():
    encoder, again = Encoder(ranks()), []
    for lines in (1000, 2000):
        text = "\n".join(prose(k if k % 2 else 0, 12) for k in range(lines))
        counted = CountedText(text, encoder)
        before = counted.encoded_chars
        for edit in repeated_lines(text):
            counted.edit(*edit)
        again.append(counted.encoded_chars - before)
    assert again[1] < 2.2 * again[0]


def test_counts_follow_random_edits():
    encoder, rng = Encoder(ranks()), random.Random(3)
    for seed in range(15):
        text = "".join(rng.choices(["ab", " ", "  ", "\n", "é", "word", "'ll", "9", "."], k=rng.choice([0, 3, 900])))
        counted = CountedText(text, encoder)
        for _ in range(12):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 5, 400]))
            new = rng.choice(["", " ", "x", " new words\n", "  "])
            counted.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert counted.text == text
            assert counted.tokens == len(encoder.ids(text)), (seed, text[:80])


def test_repeated_lines_are_not_counted_after_the_edits(docs, empty):
    rows = {r["doc_id"]: r for r in count_through_edits(docs, ranks()).collect()}
    assert rows[11]["n_edits"] == 2 and rows[11]["n_tokens_after"] == len(Encoder(ranks()).ids("line a\nline b\n"))
    assert rows[0]["n_tokens"] == rows[1]["n_tokens"] == 0
    assert repeated_lines("") == [] and count_through_edits(empty, ranks()).count() == 0


def test_passages_shared_by_documents_are_found_and_cut(docs, empty, texts):
    found = {(r["doc_id"], r["source_id"]): (r["start_word"], r["end_word"]) for r in passages.repeated_passages(docs).collect()}
    assert found[(8, 9)] == (80, 140)
    assert (5, 4) in found and (4, 5) not in found
    assert not {k for pair in found for k in pair} & set(range(50, 60))
    left = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(docs).collect()}
    assert left[8] == texts[8].split("\n")[0] and left[9] == texts[9] and 5 not in left and left[0] is None
    assert passages.repeated_passages(empty).count() == 0
    clashing = docs.withColumnsRenamed({"kept": "_spans", "lang": "start_word"})
    assert passages.drop_repeated_passages(clashing).columns == clashing.columns


def test_passages_with_one_changed_word_are_found(spark):
    rows, rng = [], random.Random(15)
    for k in range(400):
        words = [f"{w}{k}" for w in prose(k + 7000, 110).split()]
        changed = words[30:80]
        changed[rng.randrange(10, 40)] = "changed"
        rows += [(2 * k, " ".join(changed)), (2 * k + 1, " ".join(words))]
    found = {(r["doc_id"], r["source_id"]) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum((2 * k + 1, 2 * k) in found for k in range(400)) >= 398


def test_passages_are_found_though_a_shorter_document_holds_a_part(spark):
    rows = []
    for k in range(200):
        words = [f"w{k}.{i}" for i in range(200)]
        rows += [(3 * k, " ".join(words[4:50])), (3 * k + 1, " ".join([*words[60:80], *words[:50]])), (3 * k + 2, " ".join([*words[:50], *words[90:130]]))]
    found = {(r["doc_id"], r["source_id"]): (r["start_word"], r["end_word"]) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(3 * k + 2, 3 * k + 1): (0, 50) for k in range(200)}


def test_passages_equal_those_of_comparing_all_stretches(spark):
    pick = random.Random(21)
    pieces = [[f"p{k}.{i}" for i in range(pick.choice([8, 24, 30, 49, 50, 70, 130]))] for k in range(30)]
    texts = {}
    for doc in range(120):
        words: list[str] = []
        for piece in pick.choices(pieces, k=pick.randint(1, 6)):
            words += piece[pick.choice([0, 0, 3]) :] + [f"d{doc}.{len(words) + i}" for i in range(pick.choice([0, 5, 9]))]
        texts[doc] = words
    holders = defaultdict(set)
    for doc, words in texts.items():
        for start in range(len(words) - 49):
            holders[tuple(words[start : start + 50])].add((len(words), doc))
    rows = passages.repeated_passages(spark.createDataFrame([(k, " \n".join(w)) for k, w in texts.items()], "doc_id long, text string").repartition(4)).collect()
    found = defaultdict(set)
    for row in rows:
        found[row["doc_id"]] |= set(range(row["start_word"], row["end_word"]))
    for doc, words in texts.items():
        covered, shared = set(), set()
        for start in range(len(words) - 49):
            own = holders[tuple(words[start : start + 50])]
            covered |= set(range(start, start + 50)) if min(own)[0] < len(words) else set()
            shared |= set(range(start, start + 50)) if len(own) > 1 else set()
        # Of equally long documents either may be the source.
        assert covered <= found[doc] <= shared


def test_passages_with_an_edit_equal_those_of_comparing_all_stretches(spark):
    # Long texts with edits, of which others share the words on both sides of each edit.
    pick, texts = random.Random(33), {}
    for group in range(4):
        whole = [f"g{group}.{i}" for i in range(320)]
        for member in range(6):
            start = pick.choice([0, 0, 40])
            words = whole[start : pick.choice([300, 320])]
            for edit in range(pick.choice([0, 1, 3, 8])):
                at = pick.randrange(len(words))
                words[at : at + pick.choice([0, 1, 1])] = [f"e{group}.{member}.{edit}"] * pick.choice([0, 1, 1])
            texts[6 * group + member] = words + [f"d{group}.{member}.{i}" for i in range(pick.choice([0, 30]))]
    holders = defaultdict(set)

    def stretches(words: list[str]):
        for start in range(len(words)):
            for gap in (0, 1):
                for before in range(1, 49):
                    end = start + 49 + gap
                    if end <= len(words):
                        yield start, end, gap, (tuple(words[start : start + before]), tuple(words[start + before + gap : end]))

    for doc, words in texts.items():
        for _, _, gap, part in stretches(words):
            holders[hash(part)].add((len(words), doc, gap))
    rows = passages.repeated_passages(spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id long, text string").repartition(4)).collect()
    found = defaultdict(set)
    for row in rows:
        found[row["doc_id"]] |= set(range(row["start_word"], row["end_word"]))
    for doc, words in texts.items():
        covered, shared = set(), set()
        for start, end, gap, part in stretches(words):
            others = [size for size, other, longer in holders[hash(part)] if other != doc and (gap or longer)]
            if others:
                shared |= set(range(start, end))
                if min(others) < len(words):
                    covered |= set(range(start, end))
        # Passages at most one word apart are one.
        shared |= {word + 1 for word in shared if word + 2 in shared}
        assert covered <= found[doc] <= shared


def test_least_places_are_those_of_the_least_hashes():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 300).astype(np.uint64) << np.uint64(1)
    first = np.array([0, 5, 5, 120, 300])
    expected = [(start, start + int(np.argmin(hashes[start : start + 20]))) for a, b in zip(first[:-1], first[1:]) for start in range(a, b - 19)]
    assert list(zip(*(column.tolist() for column in passages.least_places(hashes, first, 20)))) == expected


def _counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_held_out_verdicts(spark, docs, empty, texts):
    rng = random.Random(8)
    good = [(k, "\n".join(prose(rng.random(), 12).capitalize() + "." for _ in range(6))) for k in range(60)]
    bad = [(k, "\n".join(" | ".join(prose(rng.random(), 4).upper().split()) + " ###" for _ in range(6))) for k in range(60, 120)]
    pages = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120) if k % 2], "doc_id long, quality int")
    model = quality.train(pages, labels)
    kept = {r["doc_id"] for r in quality.keep_content(pages, model).collect()}
    assert kept == set(range(60))
    rows = quality.judge(docs, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:6] == _counts(texts[row["doc_id"]] or "")
    assert quality.judge(empty, quality.train(empty, labels)).count() == 0


def test_near_copies_meet_and_others_stay_alone(docs, empty):
    rows = {r["doc_id"]: r for r in near_copies(docs).collect()}
    assert rows[4]["class_id"] == rows[5]["class_id"] == rows[6]["class_id"] == 4
    assert rows[6]["n_links"] == 1 and rows[5]["n_copies"] == 2
    assert all(r["class_id"] == k for k, r in rows.items() if k not in (5, 6))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == set(rows) - {5, 6}
    assert near_copies(empty).count() == 0


def test_large_groups_of_edited_copies_form_one_class(spark):
    base, rng = prose(11, 200).split(), random.Random(2)
    rows = [(0, " ".join(base))]
    for k in range(1, 60):
        words = base.copy()
        words[rng.randrange(200)] = f"edit{k}"
        rows.append((k, " ".join(words)))
    assert near_copies(spark.createDataFrame(rows, "doc_id long, text string")).select("class_id").distinct().count() == 1


def test_every_link_in_a_large_group_counts(spark, monkeypatch):
    monkeypatch.setattr(near_copies_module, "BLOCK", 40)
    base, rng = prose(12, 200).split(), random.Random(4)
    rows = []
    for k in range(100):
        words = base.copy()
        for _ in range(k % 4):
            words[rng.randrange(200)] = f"edit{k}"
        rows.append((k, " ".join(words) + f" end{k}"))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for _, t in rows]
    expected = {k: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for k, a in enumerate(sets)}
    found = {r["doc_id"]: r["n_links"] for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(expected.values()) > 5000 and sum(found.values()) >= 0.998 * sum(expected.values())
    assert all(found[k] <= expected[k] for k in expected)


def test_a_text_pasted_twice_is_a_near_copy(spark):
    text = prose(13, 150)
    rows = [(1, text), (2, f"{text} {text}"), (3, text + " again and again" * 60), (4, prose(14, 150))]
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (1, 2), 2: (1, 2), 3: (1, 2), 4: (4, 0)}


def test_plain_spans_equal_the_patterns():
    rng = random.Random(4)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choices("a1.@-_ 2", k=rng.randint(0, 24)))
        spans = base_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in spans if s[0] == "ip"] == [m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]


def test_late_digits_accounts_and_long_addresses_are_masked():
    # All keys, accounts and addresses are made up or taken from public examples.
    letters = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=60))
    model = SpanModel.train()
    for text, masked in {
        f'api_key="{letters}0123456789" and': 'api_key="[SECRET]" and',
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
        "host 2001:db8::8a2e:370:7334 is up": "host [IP] is up",
        "at 12:30:45 the std::vector met Donaudampfschifffahrtsgesellschaft": None,
    }.items():
        assert redacted(text, model.spans(text)[1]) == (masked or text)


def test_personal_data_is_found_and_masked(spark, empty):
    model = SpanModel.train()
    rows = [(1, "mail a.b@mail.example.com or +1 (555) 555-0100, card 4111 1111 1111 1111"), (2, 'token = "0f3a9c8e7d6b5a4f3e2d1c0b9a8f7e6d5c4b3a2f" from 10.0.0.1'), (3, "version 1.2.3 of 2024-01-05, page 12"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r[0]: r[1] for r in redact(docs, model).collect()}
    assert masked == {1: "mail [EMAIL] or [PHONE], card [CARD]", 2: 'token = "[SECRET]" from [IP]', 3: rows[2][1], 4: None, 5: ""}
    found = {r["doc_id"]: r for r in find_personal_data(docs, model).collect()}
    assert (found[1]["n_email"], found[1]["n_phone"], found[1]["n_card"], found[2]["n_ip"]) == (1, 1, 1, 1)
    assert found[4]["spans"] == found[3]["spans"] == ""
    assert find_personal_data(empty, model).count() == 0


def test_unseparated_phone_numbers_and_long_keys_are_masked():
    # The numbers and the key are made up for the test.
    model, key = SpanModel.train(), "".join(random.Random(9).choices("abcdefgXYZ0123456789+/", k=900))
    for text, value in [("phone: 030 1234567", "030 1234567"), ("call (0171) 1234567 now", "(0171) 1234567"), ("tel. 5551234567", "5551234567"), (f'api_key="{key}"', key)]:
        assert [text[a:b] for _, a, b in model.spans(text)[1]] == [value]
    assert model.spans("order 5551234567, page 12345")[1] == []


def test_short_notices_are_found_whatever_their_hashes(spark):
    rows = [(k, prose(k + 5000, 5)) for k in range(400)]
    notices = spark.createDataFrame([(f"own-{k}", notice) for k, notice in rows], "license_id string, notice string")
    texts = spark.createDataFrame([(k, f"{prose(k, 20 + k % 4)} {notice} {prose(k + 900, 20)}") for k, notice in rows], "doc_id long, text string")
    found = {(r["doc_id"], r["license_id"]) for r in licenses.license_notices(texts, notices).collect()}
    assert sum((k, f"own-{k}") in found for k, _ in rows) >= 396


def test_licenses_that_a_text_only_mentions_are_not_reported(spark):
    texts = {
        1: "Licensed under the Apache License. This file is not under the MIT License of the older release.",
        2: "It is licensed under the terms below. We do not use the BSD License here.",
        3: "One two three. Licensed, under the MIT license! And the BSD License.",
    }
    docs = spark.createDataFrame([*texts.items(), (3, texts[3])], "doc_id long, text string")
    found = [tuple(r) for r in licenses.license_notices(docs, licenses.notice_table(spark)).collect()]
    assert found == [(3, "MIT", 3, 1.0)]


def test_license_scan_equals_looking_at_every_place(spark):
    pick = random.Random(31)
    words = "the under license of a file mit gpl terms free".split()
    notices = [(f"n{k}", " ".join(pick.choices(words, k=pick.randint(6, 25)))) for k in range(20)]
    texts = []
    for doc in range(150):
        parts = [" ".join(pick.choices(words, k=pick.randint(0, 30)))]
        for _ in range(pick.randint(0, 2)):
            notice = pick.choice(notices)[1].split()
            if pick.random() < 0.4:
                notice[pick.randrange(len(notice))] = "other"
            parts += [" ".join(notice), " ".join(pick.choices(words, k=pick.randint(0, 30)))]
        texts.append((doc, " ".join(parts)))
    expected = set()
    for doc, text in texts:
        own = list(zip(text.split(), text.split()[1:]))
        for name, notice in notices:
            pairs = list(zip(notice.split(), notice.split()[1:]))
            size = len(pairs) + len(pairs) // 20
            if any(len(set(own[at : at + size]) & set(pairs)) >= 0.95 * len(set(pairs)) for at in range(len(own))):
                expected.add((doc, name))
    rows = licenses.license_notices(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(notices, "license_id string, notice string")).collect()
    found = {(r["doc_id"], r["license_id"]) for r in rows}
    assert found <= expected and len(found) >= 0.98 * len(expected) > 50


def test_license_notices(spark, docs, empty):
    notices = licenses.notice_table(spark)
    rows = [(k, f"{prose(k, k)} {text}. {prose(k + 1, 9)}") for k, text in enumerate(t for texts in licenses.NOTICES.values() for t in texts)]
    found = {(r["doc_id"], r["license_id"]) for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()}
    assert {(k, name) for k, name in enumerate(n for n, texts in licenses.NOTICES.items() for _ in texts)} <= found
    assert licenses.license_notices(docs, notices).count() == 0
    assert licenses.license_notices(empty, notices).count() == 0


def test_shards_are_even_and_slots_gapless(spark, empty):
    rng = random.Random(6)
    rows = [(k, 7 if k % 3 else k, rng.choice([0, 10, 200, 5000])) for k in range(4000)] + [(4000, None, None)]
    records = spark.createDataFrame(rows, "doc_id long, k long, size long")
    found = sharding.shard_by_size(records, F.col("size"), F.col("k"), shards=8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(sizes) == 8 and sizes.max() - sizes.min() <= sizes.mean() / 20
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.shard_by_size(empty.withColumn("size", F.lit(1)), F.col("size"), F.col("doc_id")).count() == 0


def test_segmentations_are_the_best_ones_and_decode(docs, empty, texts):
    lattice = PieceLattice(piece_model())
    for word in ["then a", "the  old日", "ab cd e", "aaa aaa"]:
        marked = "▁" + word.replace(" ", "▁")

        def every(start: int, score: float) -> list[float]:
            if start == len(marked):
                return [score]
            edges = ((end, lattice._edge(marked, start, end)) for end in range(start + 1, len(marked) + 1))
            return [s for end, edge in edges if edge for s in every(end, score + edge[0])]

        assert [s for s, _ in lattice.segmentations(word, 5)] == pytest.approx(sorted(every(0, 0.0), reverse=True)[:5])
    found = decode(segment(docs, piece_model()), piece_model()).collect()
    assert all(row["decoded"] == (texts[row["doc_id"]] or "") and row["lossless"] for row in found)
    assert segment(empty, piece_model()).count() == 0


def test_different_words_are_segmented_together(monkeypatch):
    # Texts made up for the test, with characters that have no piece and a very long word.
    texts = ["", None, " ", "a\u2581 b ", "日本\n\x00 é\U0001f600", "ab" * 90, *(prose(k, 200) for k in range(40))]
    lattice, one_by_one = PieceLattice(piece_model()), []
    forward = PieceLattice._forward
    monkeypatch.setattr(PieceLattice, "_forward", lambda self, word: one_by_one.append(word) or forward(self, word))
    together = list(lattice.all_segmentations(pa.array(texts), 4))
    assert one_by_one == ["▁" + "ab" * 90]
    monkeypatch.setattr(pieces, "LONG_WORD", 0)
    alone = PieceLattice(piece_model())
    assert together == [alone.segmentations(text or "", 4) for text in texts]
    assert list(lattice.all_segmentations(pa.array(texts[::-1]), 4)) == together[::-1]


def test_best_segmentations_are_as_short_as_those_of_the_library(spark):
    import sentencepiece

    known = {k: prose(k, 300) + " Released under a license, see page 12." for k in range(80)}
    docs = spark.createDataFrame([*known.items(), (99, None), (None, "x")], "doc_id long, text string")
    scores = piece_scores(docs, piece_model())
    best = segment(docs, piece_model(), scores).where("rank = 1").collect()
    own = sum(len(row["ids"]) // 4 for row in best if row["doc_id"] in known)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    assert own <= 1.02 * sum(map(len, library.encode(list(known.values()))))
    assert len(piece_scores(docs.limit(0), piece_model())) == len(scores)


def test_piece_scores_count_all_texts(spark):
    import sentencepiece

    # Texts made up for the test, with spaces wherever they may stand.
    texts = ["", " ", "  ", "a ", " b", "one  two   three ", "x\u2581 y", "\n \t z", "日本 é", None] + [f"{prose(k, 9)} " for k in range(90)]
    rows = spark.range(4500).selectExpr("id AS doc_id", "'the end' AS text").union(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    used = np.bincount(np.concatenate([library.encode(t or "") for t in texts] + [library.encode("the end")] * 4500).astype(int), minlength=len(library))
    shares = np.exp(piece_scores(rows, piece_model()))
    assert np.allclose(shares / shares.min() / 2, np.where(used, used, 0.5))
