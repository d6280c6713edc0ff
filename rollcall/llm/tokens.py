"""Byte-level BPE token ids of texts, from a rank file."""

from __future__ import annotations

import base64
import re
import sys

import numpy as np
import tiktoken
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Longer runs of white space could exceed the depth to which the pattern can backtrack.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)


class Encoder:
    """Encodes texts with a vocabulary given as ``path`` of its rank file.

    The file holds a base64 token and its id per line.  It is read where the
    encoder is made and travels to the executors with it.  The string
    ``<|endoftext|>`` in a text gets the id after the last rank.
    """

    def __init__(self, path: str | None = None, ranks: bytes = b""):
        if path is not None:
            with open(path, "rb") as file:
                ranks = file.read()
        self.ranks = ranks
        self.encodings: list[tiktoken.Encoding] = []

    def __reduce__(self):
        return Encoder, (None, self.ranks)

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers."""
        if not self.encodings:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
            # The second encoding takes a text as one piece.
            self.encodings = [
                tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}) for pattern in (SPLIT_PATTERN, r"(?s:.+)")
            ]
        split, whole = self.encodings
        found, done = [], 0
        for space in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
            # White space is one piece, but for its last character if more text follows.
            end = space.end() - (space.end() < len(text) and not text.startswith(END_OF_TEXT, space.end()))
            found += [split.encode_to_numpy(text[done : space.start()], allowed_special="all"), whole.encode_to_numpy(text[space.start() : end])]
            done = end
        rest = split.encode_to_numpy(text[done:], allowed_special="all")
        return np.concatenate([*found, rest]) if found else rest
