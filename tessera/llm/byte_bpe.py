"""Byte-level BPE: encode texts to token ids and ids back to bytes.

A batch of texts is cut into pieces, and the ranked merges are folded over the
byte arrays of its *distinct* pieces only; every text then gathers the ids of
its pieces.  The rank map is a constant of the plan, sent once to each worker.

Nulls count as empty texts, and an empty text has no ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A merge rank that no vocabulary reaches: this pair never merges.
NO_MERGE = np.int32(2**31 - 1)
#: Characters handled at once; a text is never cut, so one text may exceed it.
CHUNK_CHARS = 4_000_000
#: Longer pieces merge through a heap, whose cost grows as n log n.
LONG_PIECE = 200
#: Short pieces merge in blocks of so many, which the processor's cache can hold.
BLOCK = 8_000
LETTER, NUMBER, SPACE = 1, 2, 3
#: Spreads the keys of neighbouring pairs over the hash table (ids stay below 2^17).
MIX = 1_000_003
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or (0) anything else."""
    classes = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(map(chr, points))
    at = np.array(points)
    for code, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for match in regex.finditer(pattern, text):
            classes[at[match.start():match.end()]] = code
    return classes


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of concatenated texts begin, as a mask over code points.

    A piece is a contraction, a run of letters, of numbers or of other symbols,
    each with the one blank before it, or what remains of a run of white space.
    """
    classes = character_classes()[points]
    first = np.zeros(len(points), bool)
    first[text_starts] = True
    start = first.copy()
    start[1:] |= classes[1:] != classes[:-1]
    # The last white space before a word leaves its run; a blank joins the word.
    word = np.flatnonzero(start & (classes != SPACE) & ~first)
    word = word[classes[word - 1] == SPACE]
    start[word - 1] = True
    start[word[points[word - 1] == ord(" ")]] = False

    quote = np.flatnonzero(start & (points == ord("'")))
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    inside = np.concatenate([~first, np.zeros(2, bool)])
    for suffix in CONTRACTIONS:
        fits = np.ones(len(quote), bool)
        for k, letter in enumerate(suffix, 1):
            fits &= (padded[quote + k] == ord(letter)) & inside[quote + k]
        at = quote[fits]
        start[at + 1] = False
        after = at + 1 + len(suffix)
        after = after[after < len(points)]
        start[after[classes[after] == LETTER]] = True
    return start


@dataclass(frozen=True)
class ByteBpe:
    """Vocabulary of a byte-level BPE as arrays; ids are merge ranks."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    shifts: np.ndarray
    slots: np.ndarray

    @classmethod
    def load(cls, ranks_path: str) -> ByteBpe:
        """Read a rank file: one base64 token and its rank per line."""
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return cls.of(ranks)

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> ByteBpe:
        """Lay out the pair ranks as a collision-free two-level hash table."""
        tokens = [b""] * (max(ranks.values()) + 1)
        groups: dict[int, list[tuple[int, int]]] = {}
        pairs = 0
        for token, rank in ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    key = (left << 17 | right) * MIX
                    groups.setdefault(key % 32_749, []).append((key, rank))
                    pairs += 1
        size = 2 * pairs + 100_003
        shifts, slots = np.zeros(32_749, np.int64), np.full(size, -1, np.int64)
        for group, members in sorted(groups.items(), key=lambda g: -len(g[1])):
            shift = 0
            while (len({(key + shift) % size for key, _ in members}) < len(members)
                   or any(slots[(key + shift) % size] >= 0 for key, _ in members)):
                shift += 1
            shifts[group] = shift
            for key, rank in members:
                slots[(key + shift) % size] = key // MIX << 17 | rank
        return cls(tokens, np.array([ranks[bytes([b])] for b in range(256)], np.int32), shifts, slots)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of neighbours would form."""
        pair = left.astype(np.int64) << 17 | right
        key = pair * MIX
        found = self.slots[(key + self.shifts[key % len(self.shifts)]) % len(self.slots)]
        return np.where(found >> 17 == pair, found & 0x1FFFF, NO_MERGE).astype(np.int32)

    def merge_short(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fold the merges over many byte arrays at once: in every step each array merges its
        leftmost pair of lowest rank.  Returns (array number, id) in order."""
        ids, word = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(ids), NO_MERGE, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.minimum.reduceat(rank, starts)
            if (ended := lowest == NO_MERGE).any():
                over = np.repeat(ended, sizes)
                done.append((word[over], ids[over]))
                ids, word, rank = ids[~over], word[~over], rank[~over]
                lowest, sizes = lowest[~ended], sizes[~ended]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            at = at[np.concatenate([[True], word[at[1:]] != word[at[:-1]]])]
            ids[at] = rank[at]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))  # one neighbour goes in each earlier array
            ids, word, rank = ids[stay], word[stay], rank[stay]
            rank[at] = NO_MERGE
            right = at[at + 1 < len(ids)]
            right = right[word[right] == word[right + 1]]
            rank[right] = self.pair_ranks(ids[right], ids[right + 1])
            left = at[at > 0] - 1
            left = left[word[left] == word[left + 1]]
            rank[left] = self.pair_ranks(ids[left], ids[left + 1])
        if not done:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        word, ids = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        return word[order], ids[order]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same fold over one long byte array: a heap yields the next pair."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pair_ranks(ids[:-1], ids[1:])
        tokens, after = ids.tolist(), [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(r, i, tokens[i], tokens[i + 1]) for i, r in enumerate(ranks.tolist()) if r < NO_MERGE]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}

        def push(i: int, j: int) -> None:
            pair = tokens[i], tokens[j]
            if pair not in known:
                known[pair] = int(self.pair_ranks(np.array([pair[0]]), np.array([pair[1]]))[0])
            if known[pair] < NO_MERGE:
                heapq.heappush(heap, (known[pair], i, *pair))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != left or j < 0 or tokens[j] != right:
                continue
            tokens[i], tokens[j] = rank, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return [t for t in tokens if t >= 0]

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces: their counts, and all ids one after the other."""
        lengths = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:][:len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        whole = pc.index_in(pieces, value_set=pa.array(self.tokens, pa.binary()))
        whole = whole.fill_null(-1).to_numpy(zero_copy_only=False)
        short = (whole < 0) & (lengths <= LONG_PIECE)
        known = np.flatnonzero(whole >= 0)
        words, parts = [known], [whole[known]]
        begins = np.concatenate([[0], np.cumsum(lengths)])
        for at in range(0, len(pieces), BLOCK):
            part = short[at:at + BLOCK]
            block = data[begins[at]:begins[min(at + BLOCK, len(pieces))]]
            size = lengths[at:at + BLOCK]
            word, ids = self.merge_short(block[np.repeat(part, size)], size[part])
            words.append(at + np.flatnonzero(part)[word])
            parts.append(ids)
        for i in np.flatnonzero((whole < 0) & (lengths > LONG_PIECE)).tolist():
            merged = self.merge_long(pieces[i].as_py())
            words.append(np.full(len(merged), i))
            parts.append(np.array(merged))
        word = np.concatenate(words)
        order = np.argsort(word, kind="stable")
        return np.bincount(word, minlength=len(pieces)), np.concatenate(parts).astype(np.int32)[order]

    def encode_chunk(self, texts: pa.Array, ids_too: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Count of ids of each text, and all ids in order when asked for."""
        chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = "".join(texts.to_pylist())
        if not joined:
            return np.zeros(len(texts), np.int64), np.empty(0, np.int32)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(chars)
        start = np.flatnonzero(piece_starts(points, (ends - chars)[chars > 0]))
        width = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
        byte_at = np.append(np.cumsum(width, dtype=np.int64) - width, width.sum(dtype=np.int64))
        offsets = byte_at[np.append(start, len(points))].astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(start), [
            None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())]).dictionary_encode()
        code = pieces.indices.to_numpy()
        counts, ids = self.encode_pieces(pieces.dictionary)
        n = counts[code]
        upto = np.concatenate([[0], np.cumsum(n)])
        cut = np.searchsorted(start, np.append(0, ends))
        per_text = np.diff(upto[cut])
        if not ids_too:
            return per_text, None
        base = np.concatenate([[0], np.cumsum(counts)])[code]
        return per_text, ids[np.repeat(base - upto[:-1], n) + np.arange(upto[-1])]

    def chunks(self, texts: pa.Array, ids_too: bool = True):
        """Encode a batch of texts in chunks of bounded size."""
        texts = texts.fill_null("")
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + CHUNK_CHARS, "right")))
            yield self.encode_chunk(texts.slice(at, to - at), ids_too)
            at = to

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as a list array."""
        parts = [pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), pa.array(ids, pa.int32()))
                 for n, ids in self.chunks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def count(self, texts: pa.Array) -> pa.Array:
        """Number of ids of each text."""
        parts = [n for n, _ in self.chunks(texts, ids_too=False)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Concatenated bytes of the tokens of each list of ids."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        pieces = pa.array(self.tokens, pa.large_binary()).take(pa.array(flat))
        count = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        cut = np.append(0, np.cumsum(count))
        at = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:][:len(pieces) + 1] if len(flat) else np.zeros(1)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [
            None, pa.py_buffer(at[cut].astype(np.int64)), pieces.buffers()[2] if len(flat) else pa.py_buffer(b"")]
        ).cast(pa.binary())


def default_ranks_path() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_column(text: Column, bpe: ByteBpe) -> Column:
    """Token ids (array of int) of a text column."""
    return F.arrow_udf(lambda texts: bpe.encode(texts), "array<int>")(text)


def count_column(text: Column, bpe: ByteBpe) -> Column:
    """Number of token ids of a text column."""
    return F.arrow_udf(lambda texts: bpe.count(texts), "bigint")(text)


def decode_column(ids: Column, bpe: ByteBpe) -> Column:
    """Bytes (binary) that an array of token ids stands for."""
    return F.arrow_udf(lambda batch: bpe.decode(batch), "binary")(ids)
