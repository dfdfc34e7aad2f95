"""Benchmark decontamination by latent semantic retrieval.

A randomised singular value decomposition of the TF-IDF matrix of all passages gives every
run of words a short latent vector.  Windows of each text whose vector has a high cosine with
that of a benchmark item are candidates; a longest common subsequence of words then confirms
them.  Where the wording differs, the end of the item, which holds its answer, must be there too.

A null text counts as empty.  Texts and items without words match nothing, and an
item that occurs twice is found under both ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_BITS = 15
#: Latent dimensions, and words in a passage of the decomposition.
RANK, PASSAGE = 64, 32
#: Low enough for nearly all paraphrases that keep ``PARAPHRASE`` of an item's words.
MIN_COSINE = 0.5
#: Shares of an item's words that stand in order in a copy, and in a paraphrase with its answer.
COPY, PARAPHRASE, ANSWER = 0.8, 0.6, 0.5
#: Each window length serves the items up to a quarter longer.  Windows consist of blocks of
#: words and begin at every fourth of their length, or oftener.
GROWTH, BLOCK, STRIDES = 1.25, 4, 4
CHUNK_BYTES = 400_000
#: Benchmark items matched in one pass over the corpus.
ITEM_BLOCK = 20_000

WORD_BYTES = bytes(c + 32 if ord("A") <= c <= ord("Z") else c if c > 127 or chr(c).isalnum() else ord(" ")
                   for c in range(256))
LETTERS = np.random.default_rng(3).integers(0, 2**32, 16 * 256, dtype=np.uint32)


def words_of(text: str) -> list[bytes]:
    """Lower-cased words; of ASCII only letters and digits belong to them."""
    return text.encode().translate(WORD_BYTES).split()


def terms_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed term of every word of all texts, and the number of words of each text."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]).translate(WORD_BYTES), np.uint8)
    inside = data != ord(" ")
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edge[::2], edge[1::2] - edge[::2]
    upto = np.cumsum(np.array([len(e) + 1 for e in encoded], np.int64))
    counts = np.diff(np.searchsorted(starts, upto, "right"), prepend=0)
    if not len(starts):
        return np.empty(0, np.int64), counts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    hashed = np.add.reduceat(LETTERS[(place & 15) << 8 | data[inside]], first, dtype=np.uint32)
    return (hashed * np.uint32(0x9E3779B1) >> np.uint32(32 - TERM_BITS)).astype(np.int64), counts


def text_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with bounded text in its first column; a text is never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES, prepend=-1)).tolist()
    for start, end in zip(cuts, [*cuts[1:], len(ends)]):
        yield batch.slice(start, end - start)


def texts_in(batch: pa.RecordBatch) -> list[str]:
    """Texts of the first column; a null is an empty text."""
    return [text or "" for text in batch.column(0).to_pylist()]


def passage_starts(counts: np.ndarray) -> np.ndarray:
    """Positions where a text or the next ``PASSAGE`` words of it begin."""
    first = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(first, counts)
    return np.flatnonzero(within % PASSAGE == 0)


def summed(docs: DataFrame, shape: tuple[int, ...], add) -> np.ndarray:
    """Sum over the corpus of an array of fixed shape; executors combine the parts in a tree."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in text_chunks(batch):
                terms, counts = terms_of(texts_in(chunk))
                if len(terms):
                    add(total, terms, counts, chunk.column(1).to_numpy(zero_copy_only=False))
        yield pa.record_batch({"part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    keyed = docs.select("text", F.xxhash64("doc_id").alias("key"))
    parts = keyed.mapInArrow(partial, "part binary").rdd.map(lambda row: np.frombuffer(row[0], np.float32))
    if not parts.getNumPartitions():
        return np.zeros(shape)
    return parts.treeReduce(np.add, depth=3).reshape(shape).astype(np.float64)


@dataclass(frozen=True)
class LatentSpace:
    """A latent vector, weighted by inverse document frequency, for every term."""

    vectors: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Unit vector of a run of words."""
        vector = self.vectors[terms].sum(axis=0)
        return vector / max(float(np.linalg.norm(vector)), 1e-9)


def fit_latent_space(docs: DataFrame, rank: int = RANK) -> LatentSpace:
    """Randomised decomposition of the passages of all texts, in one pass over them.

    The executors count the passages of every term, and add up the passage-term matrix in
    ``rank`` rows: document and position of a passage draw its row and its sign.  The
    driver weights the small matrix and decomposes it.
    """
    size = 1 << TERM_BITS

    def add(total: np.ndarray, terms: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> None:
        starts = passage_starts(counts)
        passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(terms))))
        both = np.sort(passage * size + terms)
        total[0] += np.bincount(both[np.append(True, both[1:] != both[:-1])] % size, minlength=size)
        text = np.searchsorted(np.cumsum(counts), starts, "right")
        drawn = (keys[text].astype(np.uint64) + starts.astype(np.uint64) - (np.cumsum(counts) - counts)[text].astype(np.uint64))
        drawn = (drawn ^ drawn >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        row = 1 + (drawn >> np.uint64(33)).astype(np.int64) % rank
        sign = 1.0 - 2.0 * (drawn >> np.uint64(32) & np.uint64(1)).astype(np.float64)
        np.add.at(total.reshape(-1), row[passage] * size + terms, sign[passage])
        total[-1, 0] += len(starts)

    found = summed(docs, (rank + 2, size), add)
    idf = np.log((found[-1, 0] + 1) / (found[0] + 1))
    _, scale, right = np.linalg.svd(found[1:-1] * idf, full_matrices=False)
    solid = scale > max(scale.max(initial=0), 1e-9) * 1e-3
    return LatentSpace((right[solid].T / scale[solid] * idf[:, None]).astype(np.float32))


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence of words, with one bit for each word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def stride(length: int) -> int:
    """Blocks from one window to the next: a power of two, at most a fourth of the window."""
    return 1 << max(0, (length // STRIDES).bit_length() - 1)


@dataclass(frozen=True)
class LeakFinder:
    """Benchmark items by window length in blocks, with their latent vectors."""

    space: LatentSpace
    items: list[tuple[int, list[bytes]]]
    terms: list[np.ndarray]
    groups: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, space: LatentSpace, items: list[tuple[int, str | None]]) -> LeakFinder:
        """Prepare the items (item_id, text)."""
        items = [(i, t) for i, t in items if words_of(t or "")]
        split = [(i, words_of(t)) for i, t in items]
        lengths: dict[int, list[int]] = {}
        for at, (_, words) in enumerate(split):
            length = 4.0
            while length * GROWTH <= len(words):
                length *= GROWTH
            lengths.setdefault(round(length * (1 + GROWTH) / 2 / BLOCK), []).append(at)
        terms = [terms_of([t])[0] for _, t in items]
        groups = {length: (np.array(own), np.array([space.embed(terms[at]) for at in own], np.float32))
                  for length, own in lengths.items()}
        return cls(space, split, terms, groups)

    def candidates(self, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays of text, item, first word and cosine of every window near an item, by window length.

        Texts are laid out in whole blocks with empty ones between them, so that no window
        reaches from one text into the next.
        """
        longest = max(self.groups)
        align = stride(longest)
        blocks = (-(-counts // BLOCK) + longest + align - 1) // align * align
        first = np.cumsum(blocks) - blocks
        vectors = np.vstack([self.space.vectors, np.zeros_like(self.space.vectors[:1])])
        laid = np.full(blocks.sum() * BLOCK, len(vectors) - 1)
        laid[np.arange(len(terms)) + np.repeat(first * BLOCK - (np.cumsum(counts) - counts), counts)] = terms
        total = vectors[laid[::BLOCK]]
        for at in range(1, BLOCK):
            total += vectors[laid[at::BLOCK]]
        sums = np.zeros((len(total) + 1, total.shape[1]), np.float32)
        np.cumsum(total, axis=0, out=sums[1:])
        for length, (items, wanted) in self.groups.items():
            step = stride(length)
            window = sums[length::step] - sums[:-length:step]
            norm = np.sqrt(np.einsum("ij,ij->i", window, window)) + 1e-9
            cosines = window @ wanted.T / norm[:, None]
            near, item = np.nonzero(cosines >= MIN_COSINE)
            text = np.searchsorted(first, near * step, "right") - 1
            start = (near * step - first[text]) * BLOCK
            inside = start < counts[text]
            yield text[inside], items[item[inside]], start[inside], cosines[near, item][inside]

    def share_words(self, terms: np.ndarray, counts: np.ndarray, text: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether each text has, anywhere, the terms of enough words of the item for a paraphrase."""
        every = np.concatenate(self.terms)
        sizes = np.array([len(wanted) for wanted in self.terms])
        first, ends = np.cumsum(sizes) - sizes, np.cumsum(counts)
        present = np.zeros(1 << TERM_BITS, np.int32)
        enough = np.zeros(len(text), bool)
        order = np.argsort(text, kind="stable")
        cuts = np.flatnonzero(np.diff(text[order], prepend=-1, append=-1))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            rows = order[low:high]
            own = text[rows[0]]
            words = terms[ends[own] - counts[own]:ends[own]]
            present[words] = 1
            found = np.add.reduceat(present[every], first) >= PARAPHRASE * sizes
            present[words] = 0
            enough[rows] = found[item[rows]]
        return enough

    def find(self, texts: list[str]) -> list[list[dict]]:
        """Confirmed items of each text, the best place of each."""
        terms, counts = terms_of(texts)
        confirmed: list[list[dict]] = [[] for _ in texts]
        if not len(terms) or not self.groups:
            return confirmed
        near = [[column[enough] for column in found] for found in self.candidates(terms, counts)
                for enough in [self.share_words(terms, counts, found[0], found[1])]]
        texts_near, items_near, starts, cosines = map(np.concatenate, zip(*near))
        pair = texts_near * len(self.items) + items_near
        order = np.argsort(pair, kind="stable")
        pair, starts, cosines = pair[order], starts[order], cosines[order]
        cuts = np.flatnonzero(np.diff(pair, prepend=-1, append=-1)).tolist()
        words: dict[int, list[bytes]] = {}
        ends = np.cumsum(counts)
        marks = np.zeros(1 << TERM_BITS, np.int32)
        for first, last in zip(cuts[:-1], cuts[1:]):
            text, item = divmod(int(pair[first]), len(self.items))
            item_id, wanted = self.items[item]
            # A match needs enough words of the item around the window, in any order.
            marks[self.terms[item]] = 1
            shared = np.zeros(counts[text] + 1, np.int32)
            np.cumsum(marks[terms[ends[text] - counts[text]:ends[text]]], out=shared[1:])
            marks[self.terms[item]] = 0
            low, high = self.passage(len(wanted), starts[first:last])
            around = shared[np.minimum(high, counts[text])] - shared[low]
            good = first + np.flatnonzero(around >= PARAPHRASE * len(wanted))
            if not len(good):
                continue
            if text not in words:
                words[text] = words_of(texts[text])
            best = max((self.confirm(wanted, words[text], start, cosine)
                        for start, cosine in zip(starts[good].tolist(), cosines[good].tolist())),
                       key=lambda found: (found["common"], found["cosine"]))
            if best["common"]:
                confirmed[text].append({"item_id": item_id, **best})
        return confirmed

    @staticmethod
    def passage(length: int, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last word around a window in which an item of ``length`` words may lie."""
        margin = length // 2 + 2
        return np.maximum(0, start - margin), start + length + margin

    @classmethod
    def confirm(cls, wanted: list[bytes], words: list[bytes], start: int, cosine: float) -> dict:
        """Share of an item's words that stand in order near a window, 0 if it is no match."""
        low, high = cls.passage(len(wanted), np.array(start))
        passage = words[int(low):int(high)]
        common = 0.0
        if sum(map(set(passage).__contains__, wanted)) >= PARAPHRASE * len(wanted):
            common = common_subsequence(wanted, passage) / len(wanted)
            answer = wanted[-max(1, len(wanted) // 5):]
            if common < PARAPHRASE or common < COPY and common_subsequence(answer, passage) < ANSWER * len(answer):
                common = 0.0
        return {"cosine": min(1.0, cosine), "common": common, "near_word": start}


LEAKS = pa.list_(pa.struct({"item_id": pa.int64(), "cosine": pa.float64(), "common": pa.float64(), "near_word": pa.int64()}))


def leaks_column(text: Column | str, finder: LeakFinder) -> Column:
    """Array of the benchmark items that a text holds."""
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in text_chunks(pa.record_batch({"text": texts})):
            rows += finder.find(texts_in(chunk))
        return pa.array(rows, LEAKS)

    return F.arrow_udf(find, "array<struct<item_id: bigint, cosine: double, common: double, near_word: bigint>>")(text)


def leak_finders(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> list[LeakFinder]:
    """One finder for each block of benchmark items (item_id, text), in one latent space."""
    items = [(row.item_id, row.text) for row in benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator()]
    if not items:
        return []
    space = fit_latent_space(docs, rank)
    return [LeakFinder.of(space, items[at:at + ITEM_BLOCK]) for at in range(0, len(items), ITEM_BLOCK)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common, near_word) of every benchmark item in every document.

    ``common`` is the share of the item's words that stand in order near word ``near_word``.
    """
    columns = [leaks_column("text", finder) for finder in leak_finders(docs, benchmark)]
    if not columns:
        return docs.sparkSession.createDataFrame(
            [], "doc_id bigint, item_id bigint, cosine double, common double, near_word bigint")
    found = [docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks")) for leaks in columns]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item."""
    for finder in leak_finders(docs, benchmark):
        docs = docs.where(F.size(leaks_column("text", finder)) == 0)
    return docs
