"""Packing of documents into training sequences of at most a fixed number of tokens.

Packing looks at the histogram of lengths only, which has one bin for each
length, however many documents there are. Lengths are placed longest first, each
into the packs that are shortest so far; packs with the same lengths are one
pattern with a count. Every piece of a document then finds its place in a
pattern by its rank among the pieces of its length.

Where short pieces run out and packs stay half empty, the emptiest packs are
taken apart and their pieces cut to fill the others.
"""

from __future__ import annotations

import heapq
import json
import os
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from candela.llm.text import written

CAPACITY = 2048
END_ID = 1  # follows the ids of every document
SMALLEST_GAP = 32  # room for fewer tokens is left empty rather than filled with a cut piece
WORD_END, BETWEEN = "\x01", "\x02"  # mark the end of a piece of a word, and of a word in a list of words
PLAIN = regex.compile("[\t\n\r!-~¡-ɏ]*")  # words without marks, and the same in every normal form
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^\s\p{{L}}\p{{N}}{BETWEEN}]+")  # the vocabulary's own split pattern
KNOWN_WORDS = 500_000  # words whose ids a task remembers before it starts afresh
LONGEST_STRETCH = 4_000_000  # characters of one text that are cut into words together
BYTES_AT_ONCE = 16_000_000  # ids that a task holds before it passes them on
RANKED_TOGETHER = 100_000  # pieces of one length that one task puts in order


class Part(NamedTuple):
    """Tokens ``start`` to ``start + size`` of the pieces of one length, from rank ``rank`` on."""

    length: int
    rank: int
    start: int
    size: int


class Pack(NamedTuple):
    """``count`` sequences with ``filled`` tokens each; sequence ``i`` holds the pieces of rank ``rank + i`` of its parts."""

    filled: int
    count: int
    parts: tuple[Part, ...]

    def split(self, count: int) -> tuple[Pack, Pack]:
        """The first ``count`` sequences and the others."""
        others = tuple(part._replace(rank=part.rank + count) for part in self.parts)
        return self._replace(count=count), Pack(self.filled, self.count - count, others)

    def cut(self, tokens: int) -> tuple[Pack, Pack]:
        """The first ``tokens`` tokens of every sequence and the others."""
        head, tail, room = [], [], tokens
        for part in self.parts:
            taken = min(room, part.size)
            room -= taken
            if taken:
                head.append(part._replace(size=taken))
            if taken < part.size:
                tail.append(part._replace(start=part.start + taken, size=part.size - taken))
        return Pack(tokens, self.count, tuple(head)), Pack(self.filled - tokens, self.count, tuple(tail))


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Pack]:
    """Packs of at most ``capacity`` tokens that hold every piece; ``histogram`` has the number of pieces of each length."""
    packs: list[tuple[int, int, int, tuple]] = []  # tokens so far, order of opening, sequences, lengths as a chain
    opened = 0

    def put(filled: int, count: int, chain: tuple) -> None:
        nonlocal opened
        opened += 1
        heapq.heappush(packs, (filled, opened, count, chain))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and packs[0][0] + length <= capacity:
            filled, _, count, chain = heapq.heappop(packs)
            taken = min(left, count)
            put(filled + length, taken, (length, chain))
            if count > taken:
                put(filled, count - taken, chain)
            left -= taken
        # No pack has room: new ones take as many pieces of this length as fit.
        for each in (capacity // length, left % (capacity // length)):
            if each and left >= each:
                chain = ()
                for _ in range(each):
                    chain = (length, chain)
                put(each * length, left // each, chain)
                left %= each
    ranks: dict[int, int] = defaultdict(int)
    done = []
    for filled, _, count, chain in packs:
        parts = []
        while chain:
            length, chain = chain
            parts.append(Part(length, ranks[length], 0, length))
            ranks[length] += count
        done.append(Pack(filled, count, tuple(parts)))
    return done


def fill_gaps(packs: list[Pack], capacity: int = CAPACITY) -> list[Pack]:
    """The same tokens in packs with little room left: what the emptiest packs hold is cut to fill the fullest.

    What remains at the end is cut into sequences whose lengths are powers of two, which need no padding.
    """
    done = [p for p in packs if p.filled > capacity - SMALLEST_GAP]
    waiting = sorted(p for p in packs if p.filled <= capacity - SMALLEST_GAP)
    while waiting:
        source = waiting.pop(0)
        if not waiting:
            if source.count == 1:
                for power in (1 << b for b in reversed(range(source.filled.bit_length())) if source.filled >> b & 1):
                    head, source = source.cut(power)
                    done.append(head)
                break
            # Equal packs: some of them fill the others.
            source, rest = source.split(max(1, source.count * (capacity - source.filled) // capacity))
            waiting.append(rest)
        target = waiting.pop()
        count = min(source.count, target.count)
        for pack in (source, target):
            if pack.count > count:
                insort(waiting, pack.split(count)[1])
        moved, left = source.split(count)[0].cut(min(source.filled, capacity - target.filled))
        full = Pack(target.filled + moved.filled, count, target.parts + moved.parts)
        if full.filled > capacity - SMALLEST_GAP:
            done.append(full)
        else:
            insort(waiting, full)
        if left.filled:
            insort(waiting, left)
    return done


class Places:
    """Finds the sequences and offsets of pieces by their length and rank."""

    def __init__(self, packs: list[Pack]):
        found: dict[int, list[tuple[int, int, int, int, int, int]]] = defaultdict(list)
        sequence = 0
        for pack in packs:
            offset = 0
            for part in pack.parts:
                found[part.length].append((part.rank, part.rank + pack.count, part.start, part.size, sequence, offset))
                offset += part.size
            sequence += pack.count
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length, parts in found.items():
            # Between two neighbouring edges all ranks are cut alike.
            edges = np.unique([edge for first, end, *_ in parts for edge in (first, end)])
            rows = []
            for first, end, start, size, sequence, offset in parts:
                for i in range(*np.searchsorted(edges, (first, end)).tolist()):
                    rows.append((i, start, size, sequence - first, offset))
            rows = np.array(sorted(rows))
            self.by_length[length] = edges, np.searchsorted(rows[:, 0], np.arange(len(edges))), rows[:, 1:]

    def find(self, length: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``ranks`` each part belongs to, and its start, size, sequence and offset."""
        edges, first, rows = self.by_length[length]
        at = np.searchsorted(edges, ranks, side="right") - 1
        counts = first[at + 1] - first[at]
        owner = np.repeat(np.arange(len(ranks)), counts)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = rows[first[at][owner] + part].copy()
        found[:, 2] += ranks[owner]
        return owner, found


def pack(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """A place for every row of ``pieces``, which has ``start`` and ``length`` (1 to ``capacity``) besides the columns of ``key``.

    Adds ``sequence_id`` and ``offset``. A piece that is cut has a row for each
    part, with that part's ``start`` and ``length``, and ``whole`` false. Rows that
    are equal in ``key``, ``start`` and ``length`` have to be equal in all columns.
    ``pieces`` is read several times, so it should be stored.
    """
    counts = pieces.groupBy("length").count().collect()
    if not counts:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(True).alias("whole"))
    histogram = {row["length"]: row["count"] for row in counts}
    places = Places(fill_gaps(pack_lengths(histogram, capacity), capacity))
    # Pieces of one length are ranked in groups, so that a very common length is spread over many tasks.
    groups = max(histogram.values()) // RANKED_TOGETHER + 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(*key, "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = grouped.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("length", "group").orderBy(*key, "start")) - 1)
    ranked = ranked.join(firsts, ["length", "group"]).withColumn("rank", F.col("first") + F.col("rank")).select(*pieces.columns, "rank")
    columns = [*pieces.columns, "sequence_id", "offset", "whole"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
            rows, found = [np.empty(0, np.int64)], [np.empty((0, 4), np.int64)]
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                owner, parts = places.find(length, ranks[own])
                rows.append(own[owner])
                found.append(parts)
            rows, found = np.concatenate(rows), np.concatenate(found)
            out = {name: column for name, column in zip(batch.schema.names, batch.take(pa.array(rows)).columns) if name != "rank"}
            out["whole"] = pa.array(found[:, 1] == lengths[rows])
            out["start"] = pa.array(out["start"].to_numpy() + found[:, 0])
            out["length"], out["sequence_id"], out["offset"] = (pa.array(found[:, i]) for i in (1, 2, 3))
            yield pa.RecordBatch.from_pydict({name: out[name] for name in columns})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return ranked.mapInArrow(placed, ", ".join([*fields, "sequence_id long", "offset long", "whole boolean"]))


def merge_ranks(model: dict) -> dict[bytes, int]:
    """The tokens of a BPE vocabulary with word ends as bytes, with ``WORD_END`` for the end of a word.

    Its ids are in the order of the merges, so they serve as ranks.
    """
    # Printable characters stand for themselves, the other bytes for the characters from 256 on.
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {}
    for token, rank in model["vocab"].items():
        body = token.removesuffix("</w>")
        ranks[bytes(byte_of[c] for c in body) + (WORD_END.encode() if body != token else b"")] = rank
    return ranks


class WordEncoder:
    """Encodes texts word by word, each different word once; tokens never reach over a space.

    Words of Latin letters, digits and punctuation are encoded many at a time by
    their merge ranks, all others by the tokenizer itself.
    """

    def __init__(self, model: bytes):
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.encode_special_tokens = True  # control strings in a text are ordinary text
        ranks = merge_ranks(json.loads(model)["model"])
        self.ranked = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}{BETWEEN}]+{WORD_END}|{BETWEEN}", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[BETWEEN.encode()]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        plain = list(words) if PLAIN.fullmatch("\n".join(words)) else [word for word in words if PLAIN.fullmatch(word)]
        for word in words.difference(plain):
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        joined = BETWEEN.join([*plain, ""]).lower()
        marked = PIECE.sub(rf"\g<0>{WORD_END}", joined).replace("\n", "").replace("\r", "").replace("\t", "")
        ids = self.ranked.encode_to_numpy(marked).astype("<u4")
        ends = (4 * np.flatnonzero(ids == self.between)).tolist()
        ids = ids.tobytes()
        self.known.update((word, ids[start + 4 : end]) for word, start, end in zip(plain, [-4, *ends], ends))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the end id, as little-endian numbers of four bytes."""
        ids, start = [], 0
        while start < len(text):
            end = text.find(" ", start + LONGEST_STRETCH)
            end = len(text) if end < 0 else end
            words = text[start:end].split(" ")
            if len(self.known) > KNOWN_WORDS:
                self.known = {}
            if new := set(words).difference(self.known):
                self._learn(new)
            ids += map(self.known.__getitem__, words)
            start = end
        return b"".join(ids) + np.array([END_ID], "<u4").tobytes()


def encode_words(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (binary, four bytes each, the lowest first) in place of ``text``.

    A null text counts as empty and has only the end id. ``model_file`` defaults to
    the word vocabulary in the folder named by ``TOKENIZER_DIR``; it is read where
    the query is planned and travels to the tasks with the function.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model.value)
        for batch in batches:
            done, ids, size = 0, [], 0
            for text in batch.column(len(others)):
                ids.append(encoder.encode(text.as_py() or ""))
                size += len(ids[-1])
                if size > BYTES_AT_ONCE or done + len(ids) == len(batch):
                    rows = batch.slice(done, len(ids)).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*rows, pa.array(ids, pa.binary())], [*others, "ids"])
                    done, ids, size = done + len(ids), [], 0

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others, "text").mapInArrow(run, ", ".join([*fields, "ids binary"]))


def _checksum(start: Column, length: Column) -> Column:
    return F.crc32(F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int")))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The place of every token of ``docs`` in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``,
    a row for each piece: ``length`` tokens of the document from ``start`` on stand
    in the sequence from ``offset`` on. Documents longer than a sequence are cut,
    others only where a sequence would stay half empty. Null and empty texts have
    one token, the end id. Repeated rows are packed as often as they occur; rows
    with a null id too.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), text).alias("key"), text.alias("text"))
    tokens = (F.length("ids") / 4).cast("long")
    full = F.transform(F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(capacity).cast("long")), lambda start: F.struct(
        start.alias("start"), F.least(tokens - start, F.lit(capacity)).alias("length"), _checksum(start, F.least(tokens - start, F.lit(capacity))).alias("ids_crc32")))
    pieces = written(encode_words(rows, model_file).select("doc_id", "key", tokens.alias("doc_tokens"), F.inline(full)))
    placed = written(pack(pieces, ["key"], capacity))

    # The checksum of a cut piece needs its ids again.
    cut = placed.where("not whole").drop("ids_crc32")
    wanted = written(cut.select("key", "start", "length").distinct().groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("parts")))
    again = encode_words(rows.join(wanted, "key").select("key", "parts", "text"), model_file)
    sums = F.transform("parts", lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), _checksum(p["start"], p["length"]).alias("ids_crc32")))
    cut = cut.join(again.select("key", F.inline(sums)).distinct(), ["key", "start", "length"])
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return placed.where("whole").select(columns).union(cut.select(columns))
