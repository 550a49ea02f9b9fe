"""SimHash near-duplicates found by fuzzy keys of the binary Golay code.

Two fingerprints that differ in at most two bits have at least one of three
segments in common, and their next segment differs by two bits at most. Any two
23-bit words that close lie within four bits of a common codeword of the perfect
(23, 12) Golay code. So a fingerprint gets one key for each segment and each
codeword near the next segment, linked fingerprints share a key, and only those
that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.text import stored

MAX_BITS = 2
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = [(0, 21), (21, 21), (42, 22)]  # first bit and width

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PAIRWISE_LIMIT = 64  # larger groups are linked through shared one-bit neighbours instead of pair by pair
NEIGHBOURS_AT_ONCE = 4_000_000


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every row's whole text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def near_errors() -> np.ndarray:
    """For each syndrome, the error patterns of at most four bits that lead to a codeword.

    There are one or six for each; a row with one repeats it.
    """
    found: list[list[int]] = [[] for _ in range(2048)]
    patterns = [sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(23), weight)]
    for pattern, syndrome in zip(patterns, _syndrome(np.array(patterns)).tolist()):
        found[syndrome].append(pattern)
    return np.array([x if len(x) == 6 else x * 6 for x in found], np.int64)


def fuzzy_keys(bits: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints ``bits`` and, beside each key, the index of its fingerprint."""
    parts = [(bits >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    keys, owners = [], []
    for i, exact in enumerate(parts):
        near = parts[(i + 1) % len(parts)]
        codewords = (near[:, None] ^ errors[_syndrome(near)]) >> 11
        own = np.broadcast_to(np.arange(len(bits))[:, None], codewords.shape)
        several = np.broadcast_to((codewords[:, 0] != codewords[:, 1])[:, None], codewords.shape).copy()
        several[:, 0] = True
        keys.append(((i << 34) + (exact[:, None] << 12) + codewords)[several])
        owners.append(own[several])
    return np.concatenate(keys), np.concatenate(owners)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest index in the component of each of ``n`` nodes linked by ``a[i], b[i]``."""
    root = np.arange(n)
    while (open_ := root[a] != root[b]).any():
        a, b = a[open_], b[open_]
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != (up := root[root])).any():
            root = up
    return root


def link_groups(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints with equal keys wherever chains of two-bit steps do.

    ``keys`` is sorted. Small groups are compared pair by pair. In a large group
    two fingerprints are linked exactly if they or their one-bit neighbours
    meet, so sorting those neighbours finds all links in near-linear time.
    At most one link for each fingerprint is returned.
    """
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= PAIRWISE_LIMIT, sizes)
    left, right = [], []
    for step in range(1, min(PAIRWISE_LIMIT, int(sizes.max(initial=0)))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= MAX_BITS]
        left.append(at)
        right.append(at + step)
    masks = np.concatenate(([0], 1 << np.arange(64, dtype=np.uint64))).astype(np.uint64)
    for start, size in zip(starts[sizes > PAIRWISE_LIMIT].tolist(), sizes[sizes > PAIRWISE_LIMIT].tolist()):
        own = bits[start : start + size]
        passes = 1 + 65 * size // NEIGHBOURS_AT_ONCE
        for turn in range(passes):
            met, owner = [], []
            for mask in masks:
                near = own ^ mask
                here = np.flatnonzero((near * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(passes) == turn)
                met.append(near[here])
                owner.append(here)
            near, who = np.concatenate(met), np.concatenate(owner)
            order = np.argsort(near, kind="stable")
            near, who = near[order], who[order] + start
            same = near[1:] == near[:-1]
            left.append(who[:-1][same])
            right.append(who[1:][same])
    if not left:
        return bits[:0], bits[:0]
    different, index = np.unique(bits, return_inverse=True)
    root = _roots(len(different), index[np.concatenate(left)], index[np.concatenate(right)])
    tied = np.flatnonzero(root != np.arange(len(root)))
    return different[tied], different[root[tied]]


def near_links(distinct_bits: DataFrame) -> DataFrame:
    """``u, v``: links of at most two bits between the fingerprints in column ``bits``, enough to join every component."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = near_errors()
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys, owners = fuzzy_keys(bits, errors)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[owners].view(np.int64))], ["key", "bits"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = [], []  # rows of groups that may go on in the next batch: always of one key
        for batch in batches:
            new_keys, new_bits = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if len(new_keys) and keys and keys[-1][-1] != new_keys[-1]:
                whole = int(np.searchsorted(new_keys, new_keys[-1]))
                yield links(np.concatenate([*keys, new_keys[:whole]]), np.concatenate([*bits, new_bits[:whole]]))
                keys, bits, new_keys, new_bits = [], [], new_keys[whole:], new_bits[whole:]
            if len(new_keys):
                keys.append(new_keys)
                bits.append(new_bits)
        if keys:
            yield links(np.concatenate(keys), np.concatenate(bits))

    def links(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        u, v = link_groups(keys, bits.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    by_key = distinct_bits.select("bits").mapInArrow(keyed, "key long, bits long").repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(linked, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked, and a
    component is named by its smallest id. Null and empty texts have
    fingerprint 0 and are linked with each other. Other columns are ignored.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle))
    first = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(first)).withColumnRenamed("node", "bits")
    grouped = first.join(components, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("bits", "component_id")
    return rows.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
