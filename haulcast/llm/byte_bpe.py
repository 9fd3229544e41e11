"""Byte-level BPE as a finite-state transducer, for whole text columns.

Encoding. A text is cut by a split pattern, and each piece is encoded alone by
merge ranks. A sequence of tokens is the right encoding exactly if every two
neighbours would stay apart when encoded together, so each beginning of a piece
has one right last token. The transducer reads bytes. Its state is the set of
places at which a token could still be open; a move lists the tokens that may
end with the byte, and the one that stays apart from the token before it is
right. States and moves are made when first needed. Tokens are emitted as soon
as all open places agree on them, which is tested at the end of a piece and
after every so many bytes of a long one. What has been learned is forgotten at
a fixed size, which costs time but changes no result.

Decoding. Token bytes pass through an incremental UTF-8 decoder, which holds
back an unfinished character until its last byte arrives.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 50_000
MAX_PAIRS = 400_000
MAX_PIECES = 100_000
PAIR_SLOT_BITS = 20
#: Bytes of a long piece after which settled tokens are emitted.
LOOK_AHEAD = 4096
#: Pieces up to this many bytes are read side by side, one byte of each at a time; longer ones alone.
SHORT_PIECE = 64
PIECES_AT_ONCE = 1 << 13
BLOCK_CHARS = 1 << 20
TOKENS_PER_STEP = 1 << 16

_pieces_of_any = regex.compile(SPLIT_PATTERN).findall
#: The standard library splits quicker but knows no \\p classes; up to here, and without separators U+001C to U+001F, they are spelled out for it.
_LATIN = "".join(map(chr, range(0x250)))
_LETTERS, _NUMBERS = (re.escape("".join(regex.findall(kind, _LATIN))) for kind in (r"\p{L}", r"\p{N}"))
_beyond_latin = re.compile("[\x1c-\x1f\u0250-\U0010ffff]").search
_pieces_of_latin = re.compile(
    SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{_LETTERS}{_NUMBERS}]").replace(r"\p{L}", f"[{_LETTERS}]").replace(r"\p{N}", f"[{_NUMBERS}]")
).findall

_BYTES = [bytes((i,)) for i in range(256)]


class State(dict):
    """Maps a byte to the next state and the tokens that may end with it, each as its size, its id, and the tokens it stays apart from."""

    __slots__ = ("machine", "number", "tails")

    def __init__(self, machine: MergeTransducer, tails: tuple[bytes, ...]):
        super().__init__()
        self.machine, self.tails, self.number = machine, tails, -1

    def __missing__(self, byte: int) -> tuple[State, tuple[tuple[int, int, Apart], ...]]:
        self[byte] = move = self.machine.move(self.tails, _BYTES[byte])
        return move


class Apart(dict):
    """Whether a token stays as it is after another (-1: none) when the bytes of both are encoded together."""

    __slots__ = ("machine", "token")

    def __init__(self, machine: MergeTransducer, token: int):
        super().__init__()
        self.machine, self.token = machine, token

    def __missing__(self, before: int) -> bool:
        self.machine.n_pairs += 1
        self[before] = apart = self.machine.no_merge_across(before, self.token)
        return apart


class MergeTransducer(dict):
    """Maps a piece of a text to its ids, packed as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        # Every token and beginning of a token: its id (-1: none) and whether a longer token begins with it.
        self.nodes: dict[bytes, tuple[int, bool]] = dict.fromkeys((token[:n] for token in ranks for n in range(1, len(token))), (-1, True))
        self.nodes |= {token: (i, token in self.nodes) for token, i in ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self.states: dict[bytes, State] = {}
        self.apart: dict[int, Apart] = {}
        self._forget()

    def _forget(self) -> None:
        for state in self.states.values():  # states refer to each other in circles
            state.clear()
        self.apart.clear()
        self.edges.clear()
        self.n_pairs = 0
        self.start = State(self, (b"",))
        self.start.number = 0
        self.states = {b"": self.start}
        # The same moves as tables: by state and byte the number of the move, by that the next state and the tokens that may end.
        self.numbered, self.n_moves = [self.start], 0
        self.moves = np.full(1 << 16, -1, np.int32)
        self.after = np.zeros(1 << 10, np.int32)
        self.ends = np.zeros((1 << 10, 1, 2), np.int32)
        self.recent = np.full(1 << PAIR_SLOT_BITS, -1, np.int64)

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that are not yet known."""
        pieces = list(pieces)
        data = list(map(str.encode, pieces))
        short, long = [], []
        for i, whole in enumerate(map(self.ranks.get, data)):
            if whole is not None:
                self[pieces[i]] = whole.to_bytes(4, "little")
            else:
                (short if len(data[i]) <= SHORT_PIECE else long).append(i)
        short.sort(key=lambda i: len(data[i]))
        for first in range(0, len(short), PIECES_AT_ONCE):
            some = short[first : first + PIECES_AT_ONCE]
            self.update(zip([pieces[i] for i in some], self.transduce_all([data[i] for i in some]), strict=True))
        for i in long:
            self[pieces[i]] = self.transduce(data[i])

    def transduce_all(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of short pieces, read side by side."""
        if not pieces:
            return []
        self._make_room()
        sizes = np.array([len(piece) for piece in pieces])
        order = np.argsort(-sizes, kind="stable")
        sizes, width = sizes[order], int(sizes.max())
        data = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in order]), np.uint8).reshape(-1, width).T
        going = np.searchsorted(-sizes, -np.arange(1, width + 1), side="right")
        state = np.zeros(len(pieces), np.int64)
        last = np.full((width + 1, len(pieces)), -1, np.int64)  # the right last token at each place
        for at, n in enumerate(going):
            step = state[:n] * 256 + data[at, :n]
            for new in np.unique(step[self.moves[step] < 0]).tolist():
                self._tabulate(new)
            move = self.moves[step]
            state[:n] = self.after[move]
            left = np.arange(n)
            for choice in range(self.ends.shape[1]):
                size, token = self.ends[move[left], choice].T
                right = self._stay_apart(last[at + 1 - size, left], token)
                last[at + 1, left[right]] = token[right]
                left = left[~right]
                if not len(left):
                    break
        ids, place, rows, count = np.zeros((len(pieces), width), "<u4"), sizes.copy(), np.arange(len(pieces)), np.zeros(len(pieces), np.int64)
        while len(rows):
            token = last[place[rows], rows]
            count[rows] += 1
            ids[rows, width - count[rows]] = token
            place[rows] -= self.sizes[token]
            rows = rows[place[rows] > 0]
        packed, begins, found = ids.tobytes(), (np.arange(1, len(pieces) + 1) * width - count) * 4, [b""] * len(pieces)
        for row, (i, begin) in enumerate(zip(order.tolist(), begins.tolist(), strict=True), 1):
            found[i] = packed[begin : row * width * 4]
        return found

    def _tabulate(self, step: int) -> None:
        """Put a move into the tables that many pieces read at once."""
        state, ends = self.numbered[step >> 8][step & 255]
        if state.number < 0:
            state.number = len(self.numbered)
            self.numbered.append(state)
            if len(self.numbered) * 256 > len(self.moves):
                self.moves = np.append(self.moves, np.full(len(self.moves), -1, np.int32))
        if self.n_moves == len(self.after):
            self.after = np.append(self.after, np.zeros_like(self.after))
            self.ends = np.append(self.ends, np.zeros_like(self.ends), axis=0)
        if len(ends) > self.ends.shape[1]:
            self.ends = np.pad(self.ends, ((0, 0), (0, len(ends) - self.ends.shape[1]), (0, 0)))
        self.moves[step], self.after[self.n_moves] = self.n_moves, state.number
        self.ends[self.n_moves, : len(ends)] = [end[:2] for end in ends]
        self.n_moves += 1

    def _stay_apart(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token stays apart from the one before it. Recent answers lie in a table with one slot for many pairs."""
        pair = (before + 1) << 32 | token
        slot = (pair * 0x9E3779B97F4A7C1 & 0x7FFFFFFFFFFFFFFF) >> (63 - PAIR_SLOT_BITS)
        known = self.recent[slot]
        other = np.flatnonzero(known >> 1 != pair)
        if len(other):
            pairs, where = np.unique(pair[other], return_inverse=True)
            answers = np.array([self.apart_from(x & 0xFFFFFFFF)[(x >> 32) - 1] for x in pairs.tolist()], np.int64)
            known[other] = (pairs << 1 | answers)[where]
            self.recent[slot[other]] = known[other]
        return known & 1 == 1

    def apart_from(self, token: int) -> Apart:
        found = self.apart.get(token)
        if found is None:
            found = self.apart[token] = Apart(self, token)
        return found

    def _make_room(self) -> None:
        if len(self.states) > MAX_STATES or self.n_pairs > MAX_PAIRS:
            self._forget()

    def transduce(self, data: bytes) -> bytes:
        """Packed ids of one piece, read byte by byte."""
        self._make_room()
        state, packed = self.start, []
        last = [-1]  # the right last token at each place since the last one that is settled
        for first in range(0, len(data), LOOK_AHEAD):
            for byte in data[first : first + LOOK_AHEAD]:
                state, ends = state[byte]
                for size, token, apart in ends:
                    if apart[last[-size]]:
                        last.append(token)
                        break
                else:
                    raise ValueError("every single byte must be a token")
            if first + LOOK_AHEAD < len(data):
                settled = self._settled(last, state.tails)
                packed.append(self._tokens_until(last, settled))
                del last[:settled]
        packed.append(self._tokens_until(last, len(last) - 1))
        return b"".join(packed)

    def _tokens_until(self, last: list[int], place: int) -> bytes:
        ids = []
        while place > 0:
            ids.append(last[place])
            place -= len(self.tokens[last[place]])
        return np.array(ids[::-1], "<u4").tobytes() if len(ids) > 8 else b"".join([i.to_bytes(4, "little") for i in reversed(ids)])

    def _settled(self, last: list[int], tails: tuple[bytes, ...]) -> int:
        """The last place at which a token ends whichever open place turns out to be right."""
        places = {len(last) - 1 - len(tail) for tail in tails}
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(latest - len(self.tokens[last[latest]]))
        return places.pop()

    def move(self, tails: tuple[bytes, ...], byte: bytes) -> tuple[State, tuple[tuple[int, int, Apart], ...]]:
        """The state after one more byte, and the tokens that may end with it, longest first."""
        still_open, ends = [], []
        for tail in tails:
            tail += byte
            token, longer = self.nodes.get(tail, (-1, False))
            if longer:
                still_open.append(tail)
            if token >= 0:
                ends.append((len(tail), token, self.apart_from(token)))
        still_open.append(b"")
        # The longest open part implies the others, which are its endings.
        state = self.states.get(still_open[0])
        if state is None:
            state = self.states[still_open[0]] = State(self, tuple(still_open))
        return state, tuple(ends)

    def no_merge_across(self, left: int, right: int) -> bool:
        after = self.edges.get((right, True)) or self._edge(right, first=True)
        if not after:
            return False
        if left < 0:
            return True
        before = self.edges.get((left, False)) or self._edge(left, first=False)
        ranks, i, j = self.ranks, 0, 0
        while True:
            (a, a_until), (b, b_until) = before[i], after[j]
            across = ranks.get(a + b, inf)
            if across < a_until and across <= b_until and across < inf:
                return False
            if a_until == b_until == inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _edge(self, token: int, first: bool) -> list[tuple[bytes, float]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank that ends it; empty if merging its bytes gives another result."""
        if (known := self.edges.get((token, first))) is not None:
            return known
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        starts, ends = [(parts[0], inf)], [(parts[-1], inf)]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], inf), i) for i in range(len(parts) - 1))
            if rank == inf:
                starts = ends = []
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            for edge, part in ((starts, parts[0]), (ends, parts[-1])):
                if part != edge[-1][0]:
                    edge[-1] = (edge[-1][0], rank)
                    edge.append((part, inf))
        self.edges[token, True], self.edges[token, False] = starts, ends
        return self.edges[token, first]


def read_ranks(path: str) -> bytes:
    """Contents of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def transducer(rank_lines: bytes) -> MergeTransducer:
    """The transducer of a rank file's contents; kept for the life of a Python worker."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    machine = MergeTransducer({base64.b64decode(token): int(rank) for token, rank in pairs})
    gc.freeze()  # the tables of all tokens stay, so garbage collection need not walk through them again and again
    return machine


def pieces_of(text: str | None) -> list[str]:
    """Cut a text by the split pattern; a null text has no pieces."""
    return (_pieces_of_any if _beyond_latin(text or "") else _pieces_of_latin)(text or "")


def encode_texts(texts: Iterable[str | None], machine: MergeTransducer) -> Iterator[bytes]:
    """Packed ids of each text, in order; a null text has none. Texts are taken in blocks of about a million characters."""
    block, size = [], 0
    for text in texts:
        block.append(pieces_of(text))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield from _encode_block(block, machine)
            block, size = [], 0
    yield from _encode_block(block, machine)


def _encode_block(block: list[list[str]], machine: MergeTransducer) -> list[bytes]:
    if len(machine) > MAX_PIECES:
        machine.clear()
    new = set().union(*block).difference(machine)
    machine.learn(new)
    packed = [b"".join(map(machine.__getitem__, pieces)) for pieces in block]
    for piece in new:
        if len(piece) > SHORT_PIECE:
            del machine[piece]
    return packed


def decode_stream(ids: np.ndarray, tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of ids, in parts that never end inside a character; bytes that are no UTF-8 become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for first in range(0, len(ids), TOKENS_PER_STEP):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[first : first + TOKENS_PER_STEP].tolist())))
    yield decoder.decode(b"", final=True)


def _lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encoder(spark: SparkSession, rank_path: str) -> Callable[[Column | str], Column]:
    """A column function from text to its token ids, array<int>. The driver reads the rank file and broadcasts it."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        machine = transducer(ranks.value)
        return _lists(list(encode_texts((text.as_py() for text in texts), machine)))

    return encode


def decoder(spark: SparkSession, rank_path: str) -> Callable[[Column | str], Column]:
    """A column function from token ids to their text; a null list is an empty text."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_path))

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        tokens = transducer(ranks.value).tokens
        values = ids.fill_null([]) if ids.null_count else ids
        ends = np.concatenate([[0], np.cumsum(np.asarray(values.value_lengths()))])
        flat = np.asarray(values.flatten())
        return pa.array(["".join(decode_stream(flat[a:b], tokens)) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return decode
