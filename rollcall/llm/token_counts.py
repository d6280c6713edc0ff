"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves of a few dozen pre-tokens, always before white space,
where no token can cross.  A segment tree keeps the sums of characters and tokens
over the leaves.  An edit finds its leaves by the character sums, cuts and encodes
them anew together with their neighbours, and updates the sums above them.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rollcall.llm.tokens import Encoder
from rollcall.llm.words import map_slices, strings

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_CHARS = 200
_CUT = re.compile(r"(?<=[^\s\x85\xa0])(?=[\x20\n])")

Edit = tuple[int, int, str]


def _cut(text: str) -> list[str]:
    """The text in leaves."""
    leaves, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


class CountedText:
    """A text with its token count, kept up to date through edits."""

    def __init__(self, text: str, encoder: Encoder):
        self.encoder = encoder
        self.encoded_chars = 0
        self.leaves = _cut(text)
        self._build([self._count(leaf) for leaf in self.leaves])

    def _build(self, counts: list[int]) -> None:
        """The sums over all leaves, given the tokens of each."""
        self.width = 1 << max(0, len(self.leaves) - 1).bit_length()
        rest = [0] * (self.width - len(self.leaves))
        self.chars = [0] * self.width + list(map(len, self.leaves)) + rest
        self.counts = [0] * self.width + counts + rest
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    @property
    def tokens(self) -> int:
        return self.counts[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.encoder.ids(text))

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.counts[node] = self.counts[2 * node] + self.counts[2 * node + 1]

    def _put(self, at: int, text: str) -> None:
        self.leaves[at] = text
        node = self.width + at
        self.chars[node], self.counts[node] = len(text), self._count(text) if text else 0
        while node > 1:
            node //= 2
            self._add_up(node)

    def _leaf(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replaces the characters from ``start`` to ``end`` (exclusive)."""
        size = self.chars[1]
        if not 0 <= start <= end <= size:
            raise ValueError(f"no characters {start} to {end} in a text of {size}")
        if not self.leaves:
            self.leaves = [""]
        first, begin = self._leaf(min(start, max(0, size - 1)))
        last, _ = self._leaf(min(max(start, end - 1), max(0, size - 1)))
        # White space may now meet that of a neighbour: take in a leaf with text on either side.
        left = first - 1
        while left >= 0 and not self.leaves[left]:
            left -= 1
        right = last + 1
        while right < len(self.leaves) and not self.leaves[right]:
            right += 1
        left, right = max(left, 0), min(right, len(self.leaves) - 1)
        begin -= sum(map(len, self.leaves[left:first]))
        old = "".join(self.leaves[left : right + 1])
        new = _cut(old[: start - begin] + replacement + old[end - begin :])
        room = right + 1 - left
        if len(new) <= room:
            for at, leaf in enumerate(new + [""] * (room - len(new)), left):
                if leaf or self.leaves[at]:
                    self._put(at, leaf)
        else:
            counts = self.counts[self.width : self.width + len(self.leaves)]
            self.leaves[left : right + 1] = new
            counts[left : right + 1] = map(self._count, new)
            self._build(counts)


def repeated_lines(text: str) -> list[Edit]:
    """Edits that delete each line, with its line feed, that an earlier one equals; the last comes first."""
    seen, edits, start = set(), [], 0
    for line in text.split("\n"):
        if line.strip() and line in seen:
            edits.append((start - 1, start + len(line), ""))
        seen.add(line)
        start += len(line) + 1
    return edits[::-1]


def count_through_edits(docs: DataFrame, ranks: str, edits=repeated_lines, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_tokens``, ``n_edits``, ``n_tokens_after`` and ``n_chars_again``.

    ``edits`` gives the edits of a text, in the order in which they apply; the
    default deletes repeated lines.  ``n_chars_again`` says how many characters
    the edits had encoded again.  Null and empty texts count 0 tokens.
    """
    encoder = Encoder(ranks)
    names = ["n_tokens", "n_edits", "n_tokens_after", "n_chars_again"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in strings(batch.column(1)):
            changes, counted = edits(text), CountedText(text, encoder)
            before, encoded = counted.tokens, counted.encoded_chars
            for change in changes:
                counted.edit(*change)
            rows.append((before, len(changes), counted.tokens, counted.encoded_chars - encoded))
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column, pa.int64()) for column in zip(*rows))], [id_column, *names])

    schema = T.StructType([docs.schema[id_column], *(T.StructField(name, T.LongType()) for name in names)])
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)
