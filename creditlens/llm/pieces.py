"""Encodes texts with a SentencePiece model and decodes them again, by suffix-array matching.

Words that a task has not met before are put in one string and indexed with a suffix array. Every
piece of the vocabulary is looked up in it by binary search, which gives all its occurrences; these
edges are laid out by position, and the words are relaxed over them: again and again the adjacent
symbols whose joint edge has the best score become one, as byte-pair models are defined.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
NONE = np.iinfo(np.int32).max
PART = 1 << 17


class Suffixes:
    """The suffixes of an array of small codes, sorted by their first 4, 8, 16, ... codes."""

    def __init__(self, codes: np.ndarray, depth: int) -> None:
        self.levels, width = [], 4
        c = np.concatenate([codes, np.zeros(4, codes.dtype)]).astype(np.uint64)
        n = len(codes)
        key = (c[:n] << np.uint64(48)) | (c[1 : n + 1] << np.uint64(32)) | (c[2 : n + 2] << np.uint64(16)) | c[3 : n + 3]
        while True:
            self.order = np.argsort(key)
            ordered = key[self.order]
            new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
            self.levels.append(ordered[new])
            self.first = np.append(np.flatnonzero(new), n)
            if width >= depth:
                return
            rank = np.empty(n, np.uint64)
            rank[self.order] = np.cumsum(new).astype(np.uint64) - np.uint64(1)
            key = (rank << np.uint64(32)) | np.concatenate([rank[width:], np.zeros(min(width, n), np.uint64)])
            width *= 2

    def find(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of `order` whose suffixes begin with each row of `words` (codes, then zeros)."""
        bounds, one = [], np.uint64(1)
        for at in range(0, words.shape[1], 4):
            low, high = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
            for k in range(4):
                there = at + k < lengths
                low = (low << np.uint64(16)) | np.where(there, words[:, at + k], 0).astype(np.uint64)
                high = (high << np.uint64(16)) | np.where(there, words[:, at + k], 0xFFFF).astype(np.uint64)
            bounds.append((np.searchsorted(self.levels[0], low), np.searchsorted(self.levels[0], high, "right")))
        for level in self.levels[1:]:
            joined = []
            for (a, b), (c, d) in zip(bounds[::2], bounds[1::2], strict=True):
                low = np.searchsorted(level, (a.astype(np.uint64) << np.uint64(32)) | c.astype(np.uint64))
                last = np.maximum(b, 1).astype(np.uint64) - one
                high = np.searchsorted(level, (last << np.uint64(32)) | d.astype(np.uint64))
                empty = (a >= b) | (c >= d)
                joined.append((np.where(empty, 0, low), np.where(empty, 0, np.maximum(low, high))))
            bounds = joined
        return self.first[bounds[0][0]], self.first[bounds[0][1]]


class Pieces:
    """A byte-pair SentencePiece model, from its serialised form."""

    def __init__(self, model: bytes, keep_bytes: int = 32 << 20) -> None:
        self.model = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        self.texts = [sp.id_to_piece(i) for i in every]
        self.ids = np.array([i for i in every if not (
            sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))], np.int32)
        normal = [self.texts[i] for i in self.ids]
        self.rank = np.unique([-sp.get_score(int(i)) for i in self.ids], return_inverse=True)[1].astype(np.int32)
        self.bytes = {int(self.texts[i][3:5], 16): i for i in every if sp.is_byte(i)}
        self.written = [b"" if sp.is_control(i) else bytes([int(self.texts[i][3:5], 16)]) if sp.is_byte(i)
                        else self.texts[i].replace(SPACE, " ").encode() for i in every]
        self.unknown = sp.unk_id()
        self.alphabet = np.unique(np.array([ord(c) for p in normal for c in p], np.uint32))
        self.lengths = np.array([len(p) for p in normal])
        self.longest, self.depth = int(self.lengths.max()), 4
        while self.depth < self.longest:
            self.depth *= 2
        self.codes = np.zeros((len(normal), self.depth), np.uint16)
        for i, p in enumerate(normal):
            self.codes[i, : len(p)] = self.code(p)
        # Words can be encoded apart if no piece goes on past a word's end.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S) for p in normal)
        self.word = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else "(?s).+")
        self.known: dict[str, bytes] = {}
        self.keep_bytes, self.kept = keep_bytes, 0

    def code(self, text: str) -> np.ndarray:
        """1 and up for characters that pieces have, 0 for others."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, 0).astype(np.uint16)

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """For each position and length the piece that stands there, or -1. Long texts are matched in
        parts that overlap by the longest piece."""
        table = np.full((len(codes), self.longest + 1), -1, np.min_scalar_type(-len(self.ids)))
        for lo in range(0, len(codes), PART):
            suffixes = Suffixes(codes[lo : lo + PART + self.longest], self.depth)
            low, high = suffixes.find(self.codes, self.lengths)
            n = high - low
            piece = np.repeat(np.arange(len(n)), n)
            at = suffixes.order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
            table[lo + at, self.lengths[piece]] = piece
        return table

    def relax(self, table: np.ndarray, start: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joins symbols until no two neighbours in a word share an edge; start and end of each."""
        end, done = start + 1, []
        while len(start):
            reach = end[1:] - start[:-1]
            fits = (word[1:] == word[:-1]) & (reach <= self.longest)
            piece = np.where(fits, table[start[:-1], np.where(fits, reach, 0)], -1)
            cost = np.append(np.where(piece >= 0, self.rank[piece], NONE), NONE)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.repeat(np.minimum.reduceat(cost, first), np.diff(np.append(first, len(word))))
            over = best == NONE
            done.append((start[over], end[over]))
            join = np.flatnonzero((cost == best) & ~over)
            join = join[np.concatenate(([True], word[join][1:] != word[join][:-1]))[: len(join)]]  # leftmost of a word
            end[join] = end[join + 1]
            over[join + 1] = True
            start, end, word = start[~over], end[~over], word[~over]
        start, end = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(start)
        return start[order], end[order]

    def relax_long(self, table: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long word, with a queue of pairs: first those of characters, in order, and
        those of longer symbols as they arise. A pair is one number made of its rank, start and length."""
        table = table[lo:hi]
        end, before = array("i", range(1, hi - lo + 1)), array("i", range(-1, hi - lo))
        first = np.flatnonzero(table[:-1, 2] >= 0)
        pairs = np.sort((self.rank[table[first, 2]].astype(np.int64) << 40) | (first << 8) | 2)
        ordered = (p for i in range(0, len(pairs), PART) for p in pairs[i : i + PART].tolist())
        queue: list[int] = []

        def offer(left: int) -> None:
            if (middle := end[left]) < len(end) and (size := end[middle] - left) <= self.longest and (p := table[left, size]) >= 0:
                heapq.heappush(queue, (int(self.rank[p]) << 40) | (left << 8) | size)

        following = next(ordered, None)
        while queue or following is not None:
            if following is not None and (not queue or following < queue[0]):
                pair, following = following, next(ordered, None)
            else:
                pair = heapq.heappop(queue)
            left, size = (pair >> 8) & 0xFFFFFFFF, pair & 0xFF
            if (middle := end[left]) and middle < len(end) and end[middle] == left + size:
                end[left], end[middle] = left + size, 0  # no symbol starts in the middle any more
                if left + size < len(end):
                    before[left + size] = left
                    offer(left)
                if before[left] >= 0:
                    offer(before[left])
        ends = np.frombuffer(end, np.int32)
        starts = np.flatnonzero(ends)
        return starts + lo, ends[starts] + lo

    def learn(self, words: list[str]) -> None:
        """Encodes new words and remembers them."""
        text = "\0".join(words) + "\0"
        codes, sizes = self.code(text), np.array([len(w) for w in words])
        first = np.cumsum(sizes + 1) - sizes - 1
        table, short = self.edges(codes), sizes <= 64
        owner = np.repeat(np.flatnonzero(short), sizes[short])
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[short]) - sizes[short], sizes[short])
        found = [self.relax(table, first[owner] + inside, owner)] if len(owner) else []
        found += [self.relax_long(table, int(first[i]), int(first[i] + sizes[i])) for i in np.flatnonzero(~short)]
        start, end = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(start)
        start, end = start[order], end[order]
        piece = table[start, end - start]
        ids = np.where(piece >= 0, self.ids[piece], -1).astype(np.int32)
        raw, low, high = ids.tobytes(), np.searchsorted(start, first), np.searchsorted(start, first + sizes)
        whole = np.minimum.reduceat(ids, low) >= 0
        for word, a, b, known in zip(words, low.tolist(), high.tolist(), whole.tolist(), strict=True):
            self.known[word] = raw[4 * a : 4 * b] if known else self.spell(word, ids[a:b].tolist(), (start[a:b] - start[a]).tolist())
            self.kept += 200 + 4 * len(word) + len(self.known[word])

    def spell(self, word: str, ids: list[int], starts: list[int]) -> bytes:
        """The ids with each missing one (-1) replaced by those of its character's bytes."""
        return np.array([x for i, s in zip(ids, starts, strict=True) for x in (
            [i] if i >= 0 else [self.bytes.get(y, self.unknown) for y in word[s].encode()])], np.int32).tobytes()

    def encode(self, texts: list[str | None], chars: int = 1 << 20) -> Iterator[bytes]:
        """The ids of each text as 32-bit integers; about `chars` characters are worked on at once."""
        at = 0
        while at < len(texts):
            group, held = [], 0
            while at < len(texts) and (not group or held < chars):
                group.append(self.word.findall(self.model.normalize(texts[at] or "")))
                held += len(texts[at] or "")
                at += 1
            if self.kept > self.keep_bytes:
                self.known.clear()
                self.kept = 0
            new, size = [], 0
            for word in {w for words in group for w in words} - self.known.keys():
                new.append(word)
                size += len(word) + 1
                if size > 1 << 18:
                    self.learn(new)
                    new, size = [], 0
            if new:
                self.learn(new)
            for words in group:
                yield b"".join([self.known[w] for w in words])

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.written[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def with_column(schema: StructType, name: str, kind: ArrayType | StringType) -> StructType:
    return StructType([f for f in schema.fields if f.name != name] + [StructField(name, kind)])


def put(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    if name in batch.schema.names:
        batch = batch.drop_columns([name])
    return batch.append_column(name, values)


def slices(batches: Iterator[pa.RecordBatch], text: str, chars: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about `chars` bytes of text each; one text is never cut."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        bounds = np.unique([0, *np.flatnonzero(np.diff(sizes // chars)) + 1, batch.num_rows])
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield batch.slice(lo, hi - lo)


def encode(documents: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Adds (or replaces) column `ids`, the model's token ids of each text; null for null. With
    `decoded`, a column of that name gets the text that the ids stand for, in the same pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            parts = list(pieces.encode(texts))
            ends = np.cumsum([0] + [len(p) // 4 for p in parts]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)),
                                             mask=pa.array([t is None for t in texts], pa.bool_()))
            batch = put(batch, ids, lists)
            if decoded:
                back = [None if t is None else pieces.decode(np.frombuffer(p, np.int32).tolist()) for t, p in zip(texts, parts, strict=True)]
                batch = put(batch, decoded, pa.array(back, pa.string()))
            yield batch

    schema = with_column(documents.schema, ids, ArrayType(IntegerType()))
    return documents.mapInArrow(run, with_column(schema, decoded, StringType()) if decoded else schema)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds (or replaces) column `text`, the text that the ids stand for; null for null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            yield put(batch, text, pa.array([None if x is None else pieces.decode(x) for x in batch.column(ids).to_pylist()], pa.string()))

    return encoded.mapInArrow(run, with_column(encoded.schema, text, StringType()))
