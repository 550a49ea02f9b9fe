"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

The distinct pieces of a batch of documents form one list of symbols. An
inverted index keeps, for each merge, the places whose pair it joins. Merges run
in rank order over all their places, and each joined place updates only the
pairs with its two neighbours. A piece is encoded once however often it occurs.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = (1 << 20) - 1  # stands between pieces and joins with nothing
RANKS_AT_ONCE = 256  # merges whose places are sorted out of the waiting ones together
KNOWN_PIECES = 100_000  # pieces remembered by a task before it starts afresh


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a ``.tiktoken`` rank file in order of their rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return tuple(ranked[i] for i in range(len(ranked)))


def _add(index: dict[int, list[np.ndarray]], ranks: np.ndarray, places: np.ndarray) -> list[int]:
    """Enter ``places`` into the inverted index under their ``ranks``; returns the ranks that are new in it."""
    order = np.argsort(ranks, kind="stable")
    ranks, places = ranks[order], places[order]
    starts = np.flatnonzero(np.diff(ranks, prepend=-1))
    new = []
    for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
        if rank not in index:
            index[rank] = []
            new.append(rank)
        index[rank].append(places[start:end])
    return new


class MergeReplay:
    """Encodes pieces with one vocabulary; ``tokens`` are the byte strings by rank."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.tokens = tokens
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        joined = {
            ranks[token[:i]] << 20 | ranks[token[i:]]: rank
            for rank, token in enumerate(tokens)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(joined))
        self.pair_ranks = np.array([joined[pair] for pair in self.pairs.tolist()])
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))[:-1]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known: dict[str, bytes] = {}

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that joins each pair of symbols, or -1."""
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], -1)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and where each piece's ids end in it."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = np.full(int(sizes.sum()) + len(pieces) + 1, END, np.int64)
        inner = np.ones(len(symbols), bool)
        inner[0] = False
        inner[np.cumsum(sizes + 1)] = False
        symbols[inner] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        merge = np.append(self._merge_of(symbols[:-1], symbols[1:]), -1)
        later = [(merge, np.arange(len(merge)))]  # pairs that merges of higher ranks join, with their places
        for first in range(0, len(self.tokens), RANKS_AT_ONCE):
            end = first + RANKS_AT_ONCE
            rank_of, place_of = (np.concatenate(x) for x in zip(*later))
            now = (rank_of < end) & (rank_of >= 0)
            wait = rank_of >= end
            later = [(rank_of[wait], place_of[wait])]
            index: dict[int, list[np.ndarray]] = {}
            _add(index, rank_of[now], place_of[now])
            ranks = list(index)
            heapq.heapify(ranks)
            while ranks:
                rank = heapq.heappop(ranks)
                places = np.concatenate(index.pop(rank))
                # Of pairs that overlap, the leftmost is joined first; the next round sees what is left.
                while len(places := places[merge[places] == rank]):
                    heads = places[merge[before[places]] != rank]
                    gone = after[heads]
                    right = after[gone]
                    symbols[heads] = rank
                    after[heads] = right
                    before[right] = heads
                    merge[gone] = symbols[gone] = -1
                    touched = np.concatenate((heads, before[heads]))
                    new = self._merge_of(symbols[touched], symbols[after[touched]])
                    merge[touched] = new
                    later.append((new, touched))
                    if len(soon := np.flatnonzero((new >= 0) & (new < end))):
                        for other in _add(index, new[soon], touched[soon]):
                            heapq.heappush(ranks, other)
        ends = np.cumsum(symbols >= 0)[symbols == END] - np.arange(1, len(pieces) + 2)
        return symbols[(symbols >= 0) & (symbols != END)].astype("<i4"), ends[1:]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = regex.compile(SPLIT).findall
        pieces = [split(text) for text in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        new = list(set().union(*pieces).difference(self.known))
        ids, ends = self.replay([piece.encode("utf-8", "replace") for piece in new])
        ids, ends = ids.tobytes(), (4 * ends).tolist()
        self.known.update((piece, ids[start:end]) for piece, start, end in zip(new, [0, *ends], ends))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)), "<i4") for x in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.arange(int(lengths.sum())) + np.repeat(self.starts[ids] - ends + lengths, lengths)].tobytes()


@lru_cache(maxsize=2)
def _coder(tokens: tuple[bytes, ...]) -> MergeReplay:
    return MergeReplay(tokens)


def _in_parts(texts: pa.StringArray, most: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of about ``most`` bytes, so that memory doesn't grow with the batch."""
    start, size = 0, 0
    for end, length in enumerate(pc.binary_length(texts).to_pylist(), 1):
        size += length
        if size >= most or end == len(texts):
            yield texts.slice(start, end - start).to_pylist()
            start, size = end, 0


def encode_documents(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of every whole text, and the bytes that the ids decode to.

    A null text counts as empty and has no ids. ``rank_file`` defaults to the
    multilingual vocabulary in the folder named by ``TOKENIZER_DIR``; it is read
    where the query is planned and travels to the tasks with the function.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            done = 0
            for texts in _in_parts(batch.column(1)):
                ids = coder.encode(texts)
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                decoded = pa.array([coder.decode(x) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), tokens, decoded], ["doc_id", "ids", "decoded"])
                done += len(texts)
        coder.known = {}  # the worker lives on between tasks

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids``: digests by which encodings can be compared.

    The first digest is of the decimal ids joined by commas, the second of the decoded bytes.
    """
    return encode_documents(docs, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
