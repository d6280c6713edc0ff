"""Find and redact personal data and secrets.

Plain patterns find well-formed e-mail addresses, IP addresses, payment cards
and international phone numbers.  Looser generators then propose further spans,
which may overlap: national phone numbers, masked e-mail addresses, IPv6 addresses,
bank accounts (IBAN) and secrets.
Boosted trees score these by their format and the words before them, and a
threshold per kind, calibrated on held-out examples, selects among them.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import sys
from dataclasses import dataclass
from ipaddress import IPv6Address

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rollcall.llm.boosting import BoostedTrees
from rollcall.llm.words import map_slices, strings

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone", "secret", "iban")
BASE_KINDS = KINDS[:4]
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind only spares tries in the middle of a number, where no match can start.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORTH_A_LOOK = re.compile(r"[0-9@]|[\[(][aA][tT][\])]")

_GENERATORS = {
    "email": [re.compile(r"[A-Za-z0-9._+-]{1,64}\x20?[\[(][aA][tT][\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:[\[(][dD][oO][tT][\])]|\.)\x20?[A-Za-z0-9-]{1,63}){1,4}")],
    "phone": [
        re.compile(r"(?<![0-9.+-])\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}(?![0-9.-]?[0-9])"),
        re.compile(r"(?<![0-9.+-])\(?[0-9]{2,6}\)?(?:[\x20./-]{1,2}[0-9]{2,12}){1,4}(?![0-9.-]?[0-9])"),
        re.compile(r"(?<![0-9.+-])[0-9]{5,15}(?![0-9.-]?[0-9])"),
    ],
    "secret": [re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}={0,2}")],
    "ip": [re.compile(r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{1,4}|:):[0-9A-Fa-f:]{1,35}(?![0-9A-Za-z:])")],
    "iban": [re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])")],
}
# Words just before a span that speak for its kind, and words that speak against any.
_HINTS = {
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|cell|contact", re.I),
    "secret": re.compile(r"token|secret|key|passw|credential|bearer|auth", re.I),
    "ip": re.compile(r"ip|host|address|server|from", re.I),
    "iban": re.compile(r"iban|account|bank|transfer|pay", re.I),
}
_PLAIN = re.compile(r"order|version|invoice|isbn|page|part|build|checksum|commit|sha|md5|id|ref|year|score|file", re.I)
_CONTEXT = 24


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _checked(kind: str, value: str) -> bool:
    """Whether the check digits of an IBAN, or the groups of an IPv6 address, are right."""
    if kind == "iban":
        account = value.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    if kind == "ip":
        try:
            return value.count(":") > 1 and bool(IPv6Address(value))
        except ValueError:
            return False
    return False


def _emails(text: str) -> list[Span]:
    """Looks at each @ once, so that long runs of letters cost no more than others."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        size = len(local) - len(local.rstrip(_LOCAL_PART))
        free = at + 1
        if size and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", at - size, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[Span]:
    """Spans of the plain patterns, by start, in code points."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return _sorted(found)


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data, with a high recall; they may overlap."""
    found = ((kind, m) for kind, patterns in _GENERATORS.items() for pattern in patterns for m in pattern.finditer(text))
    # Long words are no secrets, and a::b is no address.
    return list(dict.fromkeys((kind, *m.span()) for kind, m in found if kind == "email" or _DIGIT.search(m[0])))


def _features(text: str, span: Span) -> list[float]:
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - _CONTEXT) : start]
    digits = sum(map(str.isdigit, value))
    letters = sum(map(str.isalpha, value))
    runs = re.findall(r"[0-9]+|[A-Za-z]+", value)
    chance = [value.count(c) / len(value) for c in set(value)]
    return [
        KINDS.index(kind),
        len(value),
        digits,
        digits / len(value),
        letters / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(runs),
        max(map(len, runs), default=0),
        len(runs[-1]) if runs else 0,
        -sum(p * math.log2(p) for p in chance),
        value.startswith("("),
        len(set(re.findall(r"[^A-Za-z0-9]", value))),
        bool(_HINTS[kind].search(before)),
        bool(_PLAIN.search(before)),
        before[-1:] in "\"'=:",
        _checked(kind, value),
    ]


def _examples(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of made-up spans in made-up contexts.

    None of the values belongs to anyone: they are random characters put into
    the usual formats.
    """
    rng = random.Random(seed)
    pick = lambda letters, size: "".join(rng.choices(letters, k=size))
    digits, hexes, lower = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    mixed = digits + lower + lower.upper()
    word = lambda: pick(lower, rng.randint(2, 9))
    for_kind = {"email": ["mail ", "write to ", "contact "], "phone": ["phone: ", "tel. ", "call ", "mobile "], "secret": ['token = "', "api_key=", 'secret: "', "password ", "password="], "ip": ["ip ", "host ", "from "], "iban": ["IBAN ", "account ", "pay to "]}
    against = ["order ", "version ", "invoice no. ", "page ", "build ", "ref ", "commit ", "checksum "]
    x, y = [], []
    while len(x) < count:
        kind, real = rng.choice(list(for_kind)), rng.random() < 0.5
        if kind == "email":
            at, dot = rng.choice([("[at]", "."), (" (at) ", " (dot) "), ("[at]", "[dot]")])
            value = f"{word()}{at}{word()}{dot}{rng.choice(['com', 'org', 'net', 'example'])}" if real else f"{word()} (at) {word()}.{word()}{pick(lower, 9)}"
        elif kind == "phone":
            a, b, c = pick(digits, 3), pick(digits, 3), pick(digits, 4)
            real_forms = [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b} {c}", f"0{a[:2]} {b}{c}", f"(0{a}) {b}{c}", f"0{a}/{b}{c}", f"{a}{b}{c}", f"0{a}{b}{c}"]
            other = [f"{pick(digits, 4)}-{pick(digits, 2)}-{pick(digits, 2)}", f"{pick(digits, 2)}/{pick(digits, 2)}/{pick(digits, 4)}", f"{pick(digits, 4)}-{pick(digits, 4)}", f"{pick(digits, 2)} {pick(digits, 3)}", pick(digits, rng.randint(5, 15)), f"{pick(digits, 4)} {pick(digits, rng.randint(6, 10))}"]
            value = rng.choice(real_forms if real else other)
        elif kind == "ip":
            groups = [pick(hexes, rng.randint(1, 4)) for _ in range(8)]
            full, short = ":".join(groups), f"{':'.join(groups[: rng.randint(1, 4)])}::{groups[7]}"
            value = rng.choice([full, short] if real else [":".join(pick(digits, 2) for _ in range(3)), ":".join(pick(hexes, 2) for _ in range(6)), f"{pick(digits, 2)}:{pick(digits, 2)}"])
        elif kind == "iban":
            land, account = pick(lower.upper(), 2), pick(digits, rng.randint(11, 26))
            check = 98 - int(account + "".join(str(int(c, 36)) for c in land) + "00") % 97
            value = f"{land}{check if real else (check + rng.randint(1, 96)) % 97:02}{account}"
            value = " ".join(value[at : at + 4] for at in range(0, len(value), 4)) if rng.random() < 0.5 else value
        else:
            value = rng.choice([pick(hexes, 40), pick(hexes, rng.randint(16, 64)), pick(hexes, rng.randint(16, 64)), pick(mixed, rng.randint(16, 48)), pick(mixed + "+/", rng.randint(49, 1500)), pick(lower, rng.randint(20, 80)) + pick(digits, rng.randint(4, 20))]) if real else rng.choice([pick(hexes, 40), pick(hexes, rng.randint(16, 64)), f"{word()}-{word()}-{word()}-{pick(digits, 2)}", pick(digits, 18), f"{word()}_{word()}{word()}_{pick(digits, 1)}"])
        # A hash is a secret, and a bare number a phone number, only by what stands before it.
        hint = rng.choice(for_kind[kind]) if real and (kind == "secret" or value.isdigit() or rng.random() < 0.6) else rng.choice(against) if not real and rng.random() < 0.6 else f"{word()} "
        text = f"{word()} {word()} {hint}"
        x.append(_features(text + value, (kind, len(text), len(text) + len(value))))
        y.append(real)
    return np.array(x, float), np.array(y)


@dataclass
class SpanModel:
    """Scores candidates; ``thresholds`` are those that each kind must reach."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def train(cls, seed: int = 7, examples: int = 5000, precision: float = 0.98) -> SpanModel:
        """Each threshold is the lowest that gives ``precision`` on held-out examples."""
        trees = BoostedTrees.fit(*_examples(seed, examples))
        x, y = _examples(seed + 1, examples)
        thresholds = {}
        for kind in _GENERATORS:
            own = x[:, 0] == KINDS.index(kind)
            score = trees.score(x[own])
            order = np.argsort(-score, kind="stable")
            right = np.cumsum(y[own][order]) / np.arange(1, len(order) + 1)
            good = np.flatnonzero(right >= precision)
            thresholds[kind] = float(max(0.5, score[order][good[-1]])) if len(good) else 1.1
        return cls(trees, thresholds)

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The plain patterns' spans, and all spans with the selected candidates.

        Candidates that touch a plain span or a better candidate are left out.
        """
        if not _WORTH_A_LOOK.search(text):
            return [], []
        base = base_spans(text)
        proposed = candidates(text)
        if not proposed:
            return base, base
        score = self.trees.score(np.array([_features(text, span) for span in proposed], float))
        ranked = sorted((-s, span[1], -span[2], span) for s, span in zip(score.tolist(), proposed) if s >= self.thresholds[span[0]])
        taken = sorted((start, end) for _, start, end in base)
        chosen = list(base)
        covered = np.zeros(len(text) + 1, bool) if ranked else None
        for start, end in taken if ranked else []:
            covered[start:end] = True
        for *_, span in ranked:
            if not covered[span[1] : span[2]].any():
                covered[span[1] : span[2]] = True
                chosen.append(span)
        return base, _sorted(chosen)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, model: SpanModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: counts of the plain kinds, their digest, and all spans.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start;
    ``base_sha256`` is the SHA-256 of such a list of the plain patterns' spans
    alone.  Null and empty texts have none.
    """
    names = [id_column, *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [model.spans(text) for text in strings(batch.column(1))]
        counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in BASE_KINDS]
        digests = pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, pa.array([_written(spans) for _, spans in found], pa.string())], names)

    schema = T.StructType([docs.schema[id_column], *(T.StructField(n, T.LongType()) for n in names[1:5]), *(T.StructField(n, T.StringType()) for n in names[5:])])
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with ``[KIND]`` in place of each span; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """The documents with their personal data masked; a null text stays null."""
    at = docs.columns.index(text_column)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text if text is None else redacted(text, model.spans(text)[1]) for text in batch.column(at).to_pylist()]
        columns = list(batch.columns)
        columns[at] = pa.array(texts, batch.column(at).type)
        return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return map_slices(docs, text_column, work, docs.schema)
