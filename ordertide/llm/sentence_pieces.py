"""SentencePiece encoding and decoding by a Viterbi search over batches of words.

Texts are cut where no piece can cross: before white space and around
characters that no piece contains.  Each distinct chunk is segmented once per
task; chunks of equal length advance together, one position at a time.  The
hashes of their substrings are looked up among the sorted hashes of all
pieces, and the best last piece of every prefix is kept as a backpointer.

For unigram models the score of a segmentation is the sum of its pieces'
scores.  For byte-pair models a segmentation is right if no merge would have
crossed any of its borders, which depends on neighbouring pieces only: such a
border scores 0 and any other minus infinity, so the same search finds the one
segmentation that merging in order of rank gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ordertide.llm.tables import read_corpus
from ordertide.llm.texts import mix, powers, prefix_hash, slices, span_hash, utf8

SPACE = "▁"
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6

#: Chunks whose segmentation a task remembers before it starts afresh.
REMEMBERED = 1 << 20
_PAIR_SLOTS = 1 << 20
_FILTER_BITS = 20
_UNKNOWN_PENALTY = 10.0


def _message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    """Pieces of a SentencePiece model file and what the search needs to know of them.

    One more entry behind the last id stands for a character without a piece.
    """

    pieces: list[bytes]
    scores: np.ndarray
    kinds: np.ndarray
    method: int
    byte_fallback: bool
    leading_space: bool
    length: np.ndarray = field(init=False)
    raw_hash: np.ndarray = field(init=False)
    byte_ids: np.ndarray = field(init=False)
    isolated: np.ndarray = field(init=False)
    left: np.ndarray = field(init=False)
    right: np.ndarray = field(init=False)
    made_at: np.ndarray = field(init=False)

    @classmethod
    def read(cls, data: bytes) -> PieceModel:
        pieces, scores, kinds = [], [], []
        options: dict[tuple[int, int], int | bytes] = {}
        for number, value in _message(data):
            if number == 1:
                piece = dict(_message(value))
                pieces.append(piece[1])
                scores.append(float(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0]))
                kinds.append(piece.get(3, NORMAL))
            elif number in (2, 3):
                options |= {(number, k): v for k, v in _message(value)}
        method = options.get((2, 3), UNIGRAM)
        if method not in (UNIGRAM, BYTE_PAIR) or options.get((3, 2)) or options.get((3, 4), 1) or options.get((2, 24)):
            raise ValueError("only unigram and byte-pair models that leave the text as it is are supported")
        return cls(pieces, np.array(scores), np.array(kinds), method, bool(options.get((2, 35))),
                   bool(options.get((3, 3), 1)))

    def __post_init__(self):
        n = len(self.pieces)
        spelled = [p.replace(SPACE.encode(), b" ") for p in self.pieces]
        self.byte_ids = np.zeros(256, np.int32)
        for i in np.flatnonzero(self.kinds == BYTE):
            self.byte_ids[int(self.pieces[i][3:5], 16)] = i
            spelled[i] = bytes([int(self.pieces[i][3:5], 16)])
        for i in np.flatnonzero(self.kinds == CONTROL):
            spelled[i] = b""
        for i in np.flatnonzero(self.kinds == UNKNOWN):
            spelled[i] = " ⁇ ".encode()
        self.pieces = spelled
        self.length = np.array([*map(len, spelled), 0])
        data = np.frombuffer(b"".join(spelled), np.uint8)
        end = np.cumsum(self.length)
        self.raw_hash = span_hash(*prefix_hash(data), end - self.length, end)
        self.raw_hash[n] = 0x5EED
        self._power = powers(int(self.length.max()) + 1)
        text_piece = (self.kinds == NORMAL) | (self.kinds == USER_DEFINED)
        used = set(b"".join(p for p, k in zip(spelled, text_piece) if k))
        self.isolated = np.array([b < 128 and b not in used for b in range(256)])
        self.left, self.right = np.full((2, n + 1), -1)
        self.made_at = np.append(np.where(self.length[:n] > 0, -self.scores, 0), 0.0)
        usable = text_piece & (self._find_merges(text_piece) if self.method == BYTE_PAIR else True)
        ids = np.flatnonzero(usable)
        keys = self._key(self.raw_hash[ids], self.length[ids])
        order = np.argsort(keys)
        self._keys, self._ids = keys[order], ids[order]
        self._seen = np.zeros(1 << _FILTER_BITS, bool)
        self._seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
        self._pair_key = np.full(_PAIR_SLOTS, -1)
        self._pair_joins = np.zeros(_PAIR_SLOTS, bool)
        self.longest = int(self.length[ids].max(initial=1))

    @staticmethod
    def _key(raw: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        key = raw + np.asarray(length, np.uint64)
        return (key ^ (key >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)

    def _find_merges(self, text_piece: np.ndarray) -> np.ndarray:
        """Spell every piece by merging its characters; mark those that come out whole."""
        ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, text_piece)) if k}
        whole = np.zeros(len(self.pieces), bool)
        for i in sorted(ids.values(), key=lambda i: (len(self.pieces[i]), i)):
            parts = [c.encode() for c in self.pieces[i].decode()]
            while len(parts) > 1:
                found = [(-self.scores[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
                if not found:
                    break
                k = min(found)[1]
                if len(parts) == 2:
                    a, b = ids.get(parts[0]), ids.get(parts[1])
                    if a is not None and b is not None:
                        self.left[i], self.right[i] = a, b
                        self.made_at[i] = max(self.made_at[i], self.made_at[a], self.made_at[b])
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            whole[i] = len(parts) == 1
            if self.left[i] < 0:
                self.made_at[i] = -np.inf  # a single character is there from the start
        return whole

    def find(self, raw: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Piece id for each substring hash, -1 if it is no piece."""
        keys = self._key(raw, length)
        out = np.full(keys.shape, -1, np.int32)
        maybe = self._seen[keys >> np.uint64(64 - _FILTER_BITS)]
        wanted = keys[maybe]
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        out[maybe] = np.where(self._keys[at] == wanted, self._ids[at], -1) if len(self._keys) else -1
        return out

    def joins(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging would leave the border between pieces ``a`` and ``b`` alone."""
        key = a.astype(np.int64) * len(self.length) + b
        slot = (mix(key.astype(np.uint64)) & np.uint64(_PAIR_SLOTS - 1)).astype(np.int64)
        new = self._pair_key[slot] != key
        if new.any():
            pairs, place = np.unique(key[new], return_inverse=True)
            verdict = self._border_holds(pairs // len(self.length), pairs % len(self.length))
            out = self._pair_joins[slot]
            out[new] = verdict[place]
            self._pair_key[slot[new]] = key[new]
            # Two pairs can share a slot: the key written last needs its own verdict.
            last = self._pair_key[slot[new]]
            self._pair_joins[slot[new]] = verdict[np.searchsorted(pairs, last)]
            return out
        return self._pair_joins[slot]

    def _border_holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A border falls if a part ending piece ``a`` and one beginning ``b`` merge while both exist."""
        holds = np.ones(len(a), bool)
        x, x_until, row = a, np.full(len(a), np.inf), np.arange(len(a))
        while len(row):
            y, y_until, at = b[row], np.full(len(row), np.inf), np.arange(len(row))
            while len(at):
                left, right = x[at], y[at]
                joined = self.raw_hash[left] + self.raw_hash[right] * self._power[self.length[left]]
                piece = self.find(joined, self.length[left] + self.length[right])
                when = np.maximum(np.maximum(self.made_at[left], self.made_at[right]),
                                  np.where(piece >= 0, -self.scores[piece], np.inf))
                falls = (piece >= 0) & (when < x_until[at]) & (when <= y_until[at])
                holds[row[at[falls]]] = False
                y_until[at] = self.made_at[right]
                y[at] = self.left[right]
                at = at[~falls & (self.left[right] >= 0)]
            deeper = holds[row] & (self.right[x] >= 0)
            x_until, x, row = self.made_at[x][deeper], self.right[x][deeper], row[deeper]
        return holds



_CHARACTER_BYTES = np.zeros(256, np.int8)  # by first byte; 0 inside a character
_CHARACTER_BYTES[:0x80] = 1
_CHARACTER_BYTES[0xC0:0xE0] = 2
_CHARACTER_BYTES[0xE0:0xF0] = 3
_CHARACTER_BYTES[0xF0:] = 4


def segment(model: PieceModel, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of chunks of equal length, a row of bytes each, and tokens per chunk."""
    n, size = chunks.shape
    fallback = len(model.length) - 1
    sums, undo = prefix_hash(chunks.ravel())
    start = np.arange(n)[:, None] * size + np.arange(size)
    reach = min(size, max(model.longest, 4))
    # match[k][:, s] is the piece of k + 1 bytes that begins at s.
    match, any_match = [], []
    for k in range(1, reach + 1):
        at = start[:, :size - k + 1]
        piece = model.find(span_hash(sums, undo, at, at + k), k)
        if k <= 4:
            piece[(piece < 0) & (_CHARACTER_BYTES[chunks[:, :size - k + 1]] == k)] = fallback
        match.append(piece)
        any_match.append((piece >= 0).any(0))
    score = np.append(model.scores, model.scores.min() - _UNKNOWN_PENALTY)
    best = np.full((n, size + 1), -np.inf)
    best[:, 0] = 0
    last = np.full((n, size + 1), -1, np.int32)
    step = np.ones((n, size + 1), np.int32)
    for end in range(1, size + 1):
        # Longest first: in a byte-pair model the first last piece that holds is the only one.
        for k in range(min(reach, end), 0, -1):
            begin = end - k
            if not any_match[k - 1][begin]:
                continue
            piece, before = match[k - 1][:, begin], last[:, begin]
            open_ = (piece >= 0) & (before >= 0 if begin else True)
            if model.method == BYTE_PAIR:
                open_ &= last[:, end] < 0
            row = np.flatnonzero(open_)
            if not len(row):
                continue
            piece = piece[row]
            if model.method == UNIGRAM:
                total = best[row, begin] + score[piece]
            elif begin:
                total = np.where(model.joins(before[row], piece), 0.0, -np.inf)
            else:
                total = np.zeros(len(row))
            better = total > best[row, end]
            row = row[better]
            best[row, end], last[row, end], step[row, end] = total[better], piece[better], k
    # Walk all chunks back together, one piece at a time.
    at, row, backwards = np.full(n, size), np.arange(n), []
    while len(row):
        backwards.append((row, last[row, at], at - step[row, at]))
        at = at - step[row, at]
        row, at = row[at > 0], at[at > 0]
    row, piece, begin = (np.concatenate(x) for x in zip(*backwards))
    order = np.lexsort((begin, row))
    row, piece, begin = row[order], piece[order], begin[order]
    missing = piece == fallback
    if missing.any():
        if model.byte_fallback:
            spread = np.where(missing, _CHARACTER_BYTES[chunks[row, begin]], 1)
            nth = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)
            row, piece, begin, missing = (np.repeat(x, spread) for x in (row, piece, begin, missing))
            piece = np.where(missing, model.byte_ids[chunks[row, np.minimum(begin + nth, size - 1)]], piece)
        else:
            piece = np.where(missing, np.flatnonzero(model.kinds == UNKNOWN)[0], piece)
    return piece.astype(np.int32), np.bincount(row, minlength=n)


class Encoder:
    """Encodes text columns; remembers the tokens of chunks it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)  # into begin and count, in order of keys
        self.begin, self.count = np.zeros((2, 0), np.int64)
        self.tokens = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        if len(self.keys) > REMEMBERED:
            self._forget()
        size = end - start
        order = np.argsort(size, kind="stable")
        cells = 1 << 20  # bounds the tables of one search
        tokens, counts = [], []
        for length in np.unique(size):
            same = order[np.searchsorted(size[order], length):np.searchsorted(size[order], length, "right")]
            for part in np.array_split(same, -(-len(same) * int(length) // cells)):
                ids, n = segment(self.model, data[start[part][:, None] + np.arange(length)])
                tokens.append(ids)
                counts.append(n)
        count = np.concatenate(counts)
        begin = len(self.tokens) + np.cumsum(count) - count
        self.place = np.concatenate([self.place, len(self.count) + np.argsort(order, kind="stable")])
        self.keys = np.concatenate([self.keys, keys])
        by_key = np.argsort(self.keys)
        self.keys, self.place = self.keys[by_key], self.place[by_key]
        self.begin = np.concatenate([self.begin, begin])
        self.count = np.concatenate([self.count, count])
        self.tokens = np.concatenate([self.tokens, *tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and each text's first token."""
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = pc.replace_substring(texts, SPACE, " ")
        if self.model.leading_space:
            some = pc.greater(pc.binary_length(texts), 0)
            texts = pc.if_else(some, pc.binary_join_element_wise(
                pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())), texts)
        data, offsets = utf8(texts)
        if not len(data):
            return np.zeros(0, np.int32), offsets
        space, alone = data == 32, self.model.isolated[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        cut[1:-1] |= (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
        border = np.flatnonzero(cut)
        start, end = border[:-1], border[1:]
        keys = mix(span_hash(*prefix_hash(data), start, end) + (end - start).astype(np.uint64))
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            if len(self.keys) > REMEMBERED:
                new[:] = True
            self._learn(data, distinct[new], start[first[new]], end[first[new]])
        place = self.place[np.searchsorted(self.keys, distinct)][which]
        begin, count = self.begin[place], self.count[place]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.tokens[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]


def decode(model: PieceModel, ids: np.ndarray, first: np.ndarray) -> list[str]:
    """The texts of token sequences that lie one after another."""
    spelled = np.frombuffer(b"".join(model.pieces), np.uint8)
    begin = np.cumsum(model.length) - model.length
    size = model.length[ids]
    total = np.concatenate([[0], np.cumsum(size)])
    data = spelled[np.repeat(begin[ids] - total[:-1], size) + np.arange(total[-1])].tobytes()
    border = total[first]
    skip = int(model.leading_space)
    return [data[a + (skip if data[a:a + 1] == b" " else 0):b].decode("utf-8", "replace")
            for a, b in zip(border[:-1], border[1:])]


def encode_documents(documents: DataFrame, model_file: bytes) -> DataFrame:
    """Token ids of every text: ``doc_id, n_tokens, token_ids, restored``.

    ``model_file`` holds the bytes of a SentencePiece model.  ``restored``
    tells whether decoding the ids gives the text back; only a text that holds
    the mark for a space (U+2581) itself, or characters that a model without
    byte pieces does not know, does not come back.  A NULL or empty text has no
    tokens.  There is one result row per input row, repeated ids included.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(PieceModel.read(model_file))
        for part in slices(batches):
            texts = part.column("text").fill_null("")
            ids, first = encoder.encode(texts)
            back = pa.array(decode(encoder.model, ids, first), texts.type)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_tokens": np.diff(first),
                "token_ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())),
                "restored": pc.equal(back, texts)})

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_file: bytes) -> DataFrame:
    """The texts of ``token_ids``: ``doc_id, text``.  NULL and empty sequences give an empty text."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.read(model_file)
        for part in batches:
            ids = part.column("token_ids")
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text": pa.array(
                decode(model, flat, np.concatenate([[0], np.cumsum(size)])), pa.string())})

    return encoded.select("doc_id", "token_ids").mapInArrow(restore, "doc_id long, text string")


def default_model() -> bytes:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def tokens_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids."""
    return encode_documents(read_corpus(spark, data_dir, "documents"), default_model())
