"""The best segmentations of texts into the pieces of a SentencePiece model.

Pieces never reach from a word into the next, so a text is a chain of small
lattices, one for each word with the spaces before it.  A forward Viterbi pass
gives the best score up to each character of a word, and those scores are exact
heuristics for a backward A* search, which meets complete segmentations from best
to worst.  The best ones of a text change only the few words in which a change
costs least, so only those are searched.

A piece's score is the logarithm of how often it occurs.  Models of merges have ranks
in place of scores; ``piece_scores`` then counts how often the model's own encoding
uses each piece, over all texts.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.words import map_slices, slices, strings

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENTATIONS = 3
# Words with this many characters in all are remembered.
KEPT_PLACES = 3_000_000
# Longer words are rare; they go through the forward pass one by one.
LONG_WORD = 40
# Equal words in this much text are encoded once.
COUNTED_BYTES = 64 << 20
_SPACE = "▁"
_NEVER = float("-inf")
# Greater than any character, and than any piece's id.
_END = 0x110000
_BYTES = 1 << 32


class PieceLattice:
    """Segments texts into the pieces of a model.

    All different words of some texts go through the forward pass together: each step
    takes the pieces of one length that begin at one place of any word.
    """

    def __init__(self, path: str | None = None, scores: list[float] | None = None, model: bytes = b""):
        self.scores = scores
        self._met: tuple[pa.Array, tuple[np.ndarray, ...]] = pa.array([], pa.large_string()), ()
        if path is not None:
            with open(path, "rb") as file:
                model = file.read()
        self.model = model

    def __reduce__(self):
        return PieceLattice, (None, self.scores, self.model)

    @cached_property
    def _vocabulary(self) -> tuple[dict[str, tuple[float, bytes]], list[bytes], dict[int, bytes], float, int]:
        """Pieces with score and id, the text of each id, the ids of bytes, and the score of a character without a piece."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces, texts, of_byte = {}, [], {}
        for number in range(len(model)):
            piece, code = model.id_to_piece(number), number.to_bytes(4, "little")
            if model.is_byte(number):
                value = int(piece[3:-1], 16)
                of_byte[value] = code
                texts.append(bytes([value]))
            elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
                texts.append(b"")
            else:
                pieces[piece] = (self.scores[number] if self.scores else model.get_score(number), code)
                texts.append(piece.replace(_SPACE, " ").encode())
        unknown = min((score for score, _ in pieces.values() if score > -1e8), default=0.0) - 10
        return pieces, texts, of_byte, unknown, max(map(len, pieces), default=1)

    def _edge(self, word: str, start: int, end: int) -> tuple[float, bytes] | None:
        """The piece between two places; a character without a piece is written as its bytes."""
        pieces, _, of_byte, unknown, _ = self._vocabulary
        found = pieces.get(word[start:end])
        if found is None and end == start + 1:
            found = (unknown, b"".join(of_byte[b] for b in word[start].encode()))
        return found

    @cached_property
    def _tree(self) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A tree of the pieces' characters; the root is 0 and the last number a branch without an end.

        The number of each opening of a piece; the branch that each character leads to
        first; and for each branch, its parent and last character as one number, in
        ascending order, and the score and id of the piece it spells, or -1.
        """
        pieces = self._vocabulary[0]
        openings = sorted({piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}, key=lambda p: (len(p), p))
        number = {"": 0} | {opening: at for at, opening in enumerate(openings, 1)}
        steps = np.array([-1, *(number[opening[:-1]] << 21 | ord(opening[-1]) for opening in openings), 1 << 62])
        none = 0.0, b"\xff" * 4
        gains, codes = zip(*(pieces.get(opening, none) for opening in number), none)
        begins = np.full(_END + 1, len(number))
        for opening in openings:
            if len(opening) == 1:
                begins[ord(opening)] = number[opening]
        return number, begins, steps, np.array(gains), np.frombuffer(b"".join(codes), "<i4").astype(np.int64)

    def _forward(self, word: str) -> tuple[list[float], list[float], list[int], list[bytes]]:
        """For one word, what ``_best_of_words`` finds for many: scores up to each place, and the best path's last piece."""
        openings, size = self._tree[0], len(word)
        best, second, last, codes = [_NEVER] * (size + 1), [_NEVER] * (size + 1), [0] * (size + 1), [b""] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            for end in range(start + 1, size + 1):
                edge = self._edge(word, start, end)
                if edge is not None:
                    score, held = best[start] + edge[0], best[end]
                    if score > held:
                        second[end] = max(held, second[start] + edge[0])
                        best[end], last[end], codes[end] = score, start, edge[1]
                    elif score > second[end]:
                        second[end] = score
                if word[start:end] not in openings:
                    break
        return best, second, last, codes

    def _best_of_words(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """The best segmentation of each word.

        Returns the best score up to each place of the words, one word after the other;
        where each word begins there and its length; what its second-best segmentation
        loses, infinite if there is none; where its ids begin and how many they are; and
        all ids.
        """
        _, begins, steps, gains, codes = self._tree
        unknown = self._vocabulary[3]
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        base = np.cumsum(sizes + 1) - sizes - 1
        # Each word is followed by a mark with which no piece goes on.
        chars = np.full(int(sizes.sum()) + len(sizes), _END, np.int64)
        inside = np.ones(len(chars), bool)
        inside[base + sizes] = False
        chars[inside] = np.frombuffer("".join(words.to_pylist()).replace(" ", _SPACE).encode("utf-32-le"), np.uint32)
        best, second = np.full(len(chars), _NEVER), np.full(len(chars), _NEVER)
        piece, length = np.zeros(len(chars), np.int64), np.zeros(len(chars), np.int64)
        best[base] = 0.0
        short = np.flatnonzero(sizes <= LONG_WORD)
        for start in range(int(sizes[short].max(initial=0))):
            short = short[sizes[short] > start]
            end = base[short] + start
            branch, top, next_top, size = begins[chars[end]], best[end], second[end], 0
            while len(end):
                gain, code = gains[branch], codes[branch]
                if not size:
                    # A character without a piece is written as its bytes.
                    gain, code = np.where(code < 0, unknown, gain), np.where(code < 0, _BYTES + chars[end], code)
                end, size = end + 1, size + 1
                hit = np.flatnonzero(code >= 0)
                to, gain, code = end[hit], gain[hit], code[hit]
                score, other, held = top[hit] + gain, next_top[hit] + gain, best[to]
                better = score > held
                second[to] = np.where(better, np.maximum(held, other), np.maximum(second[to], score))
                to = to[better]
                best[to], piece[to], length[to] = score[better], code[better], size
                step = branch << 21 | chars[end]
                branch = np.searchsorted(steps, step)
                on = np.flatnonzero(steps[branch] == step)
                end, branch, top, next_top = end[on], branch[on], top[on], next_top[on]
        for row in np.flatnonzero(sizes > LONG_WORD).tolist():
            at = slice(base[row], base[row] + sizes[row] + 1)
            best[at], second[at], last, own = self._forward(words[row].as_py().replace(" ", _SPACE))
            length[at] = np.arange(sizes[row] + 1) - last
            piece[at] = [int.from_bytes(code, "little") if len(code) == 4 else _BYTES + char for code, char in zip(own, [0, *chars[at].tolist()])]
        # How many ids stand for the piece that ends at each place of the best paths.
        used, at = np.zeros(len(chars), np.int64), (base + sizes)[sizes > 0]
        while len(at):
            used[at] = 1
            at = at - length[at]
            at = at[length[at] > 0]
        ends = np.flatnonzero(used)
        spelled, which = np.unique(piece[ends][piece[ends] >= _BYTES], return_inverse=True)
        spellings = [self._edge(chr(char - _BYTES), 0, 1)[1] for char in spelled.tolist()]
        lengths = np.array([len(own) // 4 for own in spellings], np.int64)
        wide = ends[piece[ends] >= _BYTES]
        used[wide] = lengths[which]
        ids = np.repeat(piece[ends], used[ends]).astype("<u4")
        places = np.cumsum(used) - used
        ids[_ranges(places[wide], used[wide])] = np.frombuffer(b"".join(spellings), "<u4")[_ranges((np.cumsum(lengths) - lengths)[which], lengths[which])]
        counts = np.add.reduceat(used, base) if len(base) else base
        return best, base, sizes, best[base + sizes] - second[base + sizes], places[base], counts, ids

    def _best_of_all(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """The number of each word in the results of ``_best_of_words``, and those; words met before are remembered."""
        known, held = self._met
        at = pc.index_in(words, value_set=known)
        new = pc.is_null(at)
        number = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        found = self._best_of_words(words.filter(new))
        number[new.to_numpy(zero_copy_only=False)] = len(known) + np.arange(len(found[1]))
        if held:
            # Places and ids of the new words come after the others.
            shifts = 0, len(held[0]), 0, 0, len(held[-1]), 0, 0
            found = tuple(np.concatenate((old, more + shift if shift else more)) for old, more, shift in zip(held, found, shifts))
        if len(found[0]) <= KEPT_PLACES:
            self._met = pa.concat_arrays([known, words.filter(new)]), found
        return number, *found

    def _word_segmentations(self, word: str, best: list[float], count: int) -> list[tuple[float, bytes]]:
        """Up to ``count`` segmentations of a word, best first, by A* from its end; ``best`` is the best score up to each place."""
        *_, longest = self._vocabulary
        found: list[tuple[float, bytes]] = []
        # Of equally good entries, those nearer to the start of the word come first.
        agenda = [(-best[-1], len(word), 0, 0.0, None)]
        number = 0
        while agenda and len(found) < count:
            _, end, _, behind, path = heapq.heappop(agenda)
            if not end:
                ids = []
                while path:
                    code, path = path
                    ids.append(code)
                found.append((behind, b"".join(ids)))
                continue
            for start in range(max(0, end - longest), end):
                edge = self._edge(word, start, end)
                if edge:
                    number += 1
                    score = behind + edge[0]
                    heapq.heappush(agenda, (-(best[start] + score), start, number, score, (edge[1], path)))
        return found

    def segmentations(self, text: str, count: int = SEGMENTATIONS) -> list[tuple[float, bytes]]:
        """Up to ``count`` segmentations of a text with their scores, best first."""
        return next(self.all_segmentations(pa.array([text]), count))

    def all_segmentations(self, texts: pa.Array, count: int = SEGMENTATIONS) -> Iterator[list[tuple[float, bytes]]]:
        """For each text, up to ``count`` segmentations with their scores, best first."""
        words, first = _words(texts)
        words = words.dictionary_encode()
        number, best, base, sizes, losses, begins, counts, ids = self._best_of_all(words.dictionary)
        each = number[words.indices.to_numpy()]
        scores, losses, counts = best[base + sizes][each], losses[each], counts[each]
        data = ids[_ranges(begins[each], counts)].tobytes()
        bounds = 4 * np.concatenate(([0], np.cumsum(counts)))
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            # A text's n best segmentations can only differ in the n - 1 words that lose least.
            open_words = start + np.argsort(losses[start:end], kind="stable")[: count - 1]
            chosen: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
            for at in open_words[losses[open_words] < np.inf].tolist():
                word = each[at]
                upto = best[base[word] : base[word] + sizes[word] + 1].tolist()
                choices = self._word_segmentations(words[at].as_py().replace(" ", _SPACE), upto, count)
                longer = [(lost + choices[0][0] - score, {**changes, at: own}) for lost, changes in chosen for score, own in choices]
                chosen = sorted(longer, key=lambda c: c[0])[:count]
            total = float(sum(scores[start:end].tolist()))
            found = []
            for lost, changes in chosen:
                parts, done = [], bounds[start]
                for at in sorted(changes):
                    parts += data[done : bounds[at]], changes[at]
                    done = bounds[at + 1]
                found.append((total - lost, b"".join([*parts, data[done : bounds[end]]])))
            yield found

    @cached_property
    def _texts(self) -> pa.Array:
        return pa.array(self._vocabulary[1], pa.large_binary())

    def written(self, segmentations: list[bytes]) -> list[bytes]:
        """What the pieces of each segmentation spell, with the space that encoding put first."""
        texts = self._texts.take(pa.array(np.frombuffer(b"".join(segmentations), "<u4")))
        _, bounds, data = texts.buffers()
        data = memoryview(data) if data is not None else memoryview(b"")
        ends = np.frombuffer(bounds, np.int64)[np.cumsum([0, *map(len, segmentations)]) // 4].tolist() if len(texts) else [0] * (len(segmentations) + 1)
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation; it starts without the space that encoding put first."""
        return self.written([ids])[0].decode(errors="replace")[1:]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of ``counts`` from ``starts``, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts, each with the spaces before it, and each text's first one (with the total at the end).

    Encoding puts a space before a text, unless that is empty or null.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), _SPACE, " ").cast(pa.large_string())
    nothing = pa.scalar("", pa.large_string())
    lead = pc.if_else(pc.equal(pc.binary_length(texts), 0), nothing, pa.scalar(" ", pa.large_string()))
    texts = pc.binary_join_element_wise(lead, texts, nothing)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[: len(texts) + 1]
    if not bounds[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(bounds), np.int64)
    spaces = np.frombuffer(data, np.uint8)[: bounds[-1]] == 32
    begins = spaces & ~np.append(False, spaces[:-1])
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    ends = np.append(np.flatnonzero(begins), bounds[-1])
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), data]), np.searchsorted(ends, bounds)


def piece_scores(docs: DataFrame, model: str, text_column: str = "text") -> list[float]:
    """The score of every piece: the logarithm of its share in the model's own encoding of all texts.

    A piece that no text uses counts as half an occurrence.
    """
    with open(model, "rb") as file:
        proto = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=proto)
        used = np.zeros(len(pieces), np.int64)
        counted: list[pa.StructArray] = []

        def encode() -> None:
            words = pa.chunked_array([part.field(0) for part in counted], pa.large_string()).combine_chunks().dictionary_encode()
            times = np.zeros(len(words.dictionary), np.int64)
            np.add.at(times, words.indices.to_numpy(), np.concatenate([np.zeros(0, np.int64), *(part.field(1).to_numpy() for part in counted)]))
            # Encoding puts back the space that each word begins with.
            texts = pc.utf8_slice_codeunits(words.dictionary, 1).to_pylist()
            ids = pieces.encode(texts, num_threads=1)
            # A space at the end of a text is a word of its own.
            used[pieces.piece_to_id(_SPACE)] += sum(n for text, n in zip(texts, times.tolist()) if not text)
            times = np.repeat(times, np.fromiter(map(len, ids), np.int64, len(ids)))
            np.add.at(used, np.fromiter(chain.from_iterable(ids), np.int64, len(times)), times)
            counted.clear()

        size = 0
        for batch in batches:
            for part in slices(batch, text_column):
                counted.append(_words(part.column(0))[0].value_counts())
                size += pc.sum(pc.binary_length(part.column(0))).as_py() or 0
                if size >= COUNTED_BYTES:
                    encode()
                    size = 0
        encode()
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], ["piece", "n"])

    found = docs.select(text_column).mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    used = np.full(len(sentencepiece.SentencePieceProcessor(model_proto=proto)), 0.5)
    used[found.column("piece").to_numpy()] = found.column("n").to_numpy()
    return np.log(used / used.sum()).tolist()


def segment(docs: DataFrame, model: str, scores: list[float] | None = None, count: int = SEGMENTATIONS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The best segmentations: id, ``rank`` from 1, ``score``, ``ids`` and ``lossless``.

    ``ids`` are little-endian unsigned 32-bit numbers.  ``lossless`` says whether
    decoding them gives the text back; only the character U+2581, which stands
    for a space, does not survive.  Null and empty texts have one segmentation
    without ids.  ``scores`` (see ``piece_scores``) replace those of the model.  Where
    segmentations score equally, one whose last pieces are longer may come first or
    not, but always the same one.
    """
    lattice = PieceLattice(model, scores)
    names = [id_column, "rank", "score", "ids", "lossless"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, ranks, scores, ids = [], [], [], []
        for row, found in enumerate(lattice.all_segmentations(batch.column(1), count)):
            for rank, (score, code) in enumerate(found, 1):
                rows.append(row)
                ranks.append(rank)
                scores.append(score)
                ids.append(code)
        whole = [text.encode() for text in strings(batch.column(1))]
        same = [spelled[1:] == whole[row] for row, spelled in zip(rows, lattice.written(ids))]
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ranks, pa.int32()), pa.array(scores, pa.float64()), pa.array(ids, pa.binary()), pa.array(same, pa.bool_())], names)

    schema = T.StructType([docs.schema[id_column], T.StructField("rank", T.IntegerType()), T.StructField("score", T.DoubleType()), T.StructField("ids", T.BinaryType()), T.StructField("lossless", T.BooleanType())])
    return map_slices(docs.select(id_column, text_column), text_column, work, schema)


def decode(pieces: DataFrame, model: str, ids_column: str = "ids") -> DataFrame:
    """``pieces`` with the ``decoded`` text of their ids; null ids give null."""
    lattice = PieceLattice(model)
    at = pieces.columns.index(ids_column)
    names = [*pieces.columns, "decoded"]

    def work(batches):
        for batch in batches:
            texts = [None if ids is None else lattice.decode(ids) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return pieces.mapInArrow(work, T.StructType([*pieces.schema.fields, T.StructField("decoded", T.StringType())]))
