"""Cut documents into token pieces and pack them into as few sequences as possible.

Packing is a grouping genetic algorithm: a solution is a set of bins, and a
child takes whole well-filled bins from one parent, drops the other parent's
bins that hold the same pieces, and packs the pieces this displaces by best fit.  Pieces are dealt into blocks of bounded size; several islands work
on each block in separate tasks and pass their best solutions on between
rounds.
"""

from __future__ import annotations

import base64
import os
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import small_batches
from skyledger.session import fresh_path

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # has the id after the last rank, and is recognised where a text spells it out
ISLANDS, ROUNDS, GENERATIONS, POPULATION = 3, 2, 4, 4
BLOCK_PIECES = 8_000


class TokenBytes(dict):
    """Token ids of space-separated parts of texts, as little-endian 32-bit numbers.

    A byte-level vocabulary never joins tokens across the start of a single
    space, so a text's ids are those of its parts, and common parts are looked
    up.  Parts next to other white space are left to the whole text.
    """

    def __init__(self, vocabulary: str, most: int = 400_000):
        super().__init__()
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.most = most

    def encode(self, text: str) -> bytes:
        special = END_OF_TEXT in text
        ids = self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise ValueError("white space meets white space")
        ids = self[part] = self.encode(" " + part)
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text."""
        if len(self) > self.most:
            self.clear()
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return self.encode(text)
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, rest))
        except ValueError:
            return self.encode(text)


def token_pieces(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text",
                 size: int = 2048, end: int = 0) -> DataFrame:
    """Cut each document's tokens, closed by the id ``end``, into pieces of at most ``size``.

    Only longer documents are cut, so that all but the first piece are full.
    Returns the id, ``piece``, ``start``, ``length`` and ``ids_crc32``.  A null
    text counts as empty: one piece with the closing token.  ``vocabulary`` is
    a file of token ranks that every executor can read.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    schema = rows.select("id").withColumns({
        "piece": F.lit(0), **{c: F.lit(0).cast("bigint") for c in ("start", "length", "ids_crc32")}}).schema
    closing = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(vocabulary)
        for batch in small_batches(batches, "text"):
            row, piece, start, length, crc = [], [], [], [], []
            for i, t in enumerate(batch.column("text").to_pylist()):
                ids = tokens.of(t) + closing
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(crc, pa.int64())], schema.names)

    return rows.mapInArrow(cut, schema)


Bins = list[list[int]]


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below."""
    return max(-(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum()))


def exact_fill(sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> Bins:
    """Pack the largest piece left with one or two others that fill its bin, as exactly as can be."""
    stock: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i in rng.permutation(len(sizes)):
        stock[sizes[i]].append(int(i))
    there = np.array([bool(s) for s in stock])
    left, bins, largest = len(sizes), [], capacity

    def take(size: int) -> int:
        i = stock[size].pop()
        there[size] = bool(stock[size])
        return i

    while left:
        while not there[largest]:
            largest -= 1
        own, room = [take(largest)], capacity - largest
        while room and there[:room + 1].any():
            if there[room]:
                own.append(take(room))
                break
            pairs = np.flatnonzero(there[:room + 1] & there[room::-1]) if room else []
            best = int(pairs[-1]) if len(pairs) else int(np.flatnonzero(there[:room + 1])[-1])
            own.append(take(best))
            room -= best
        bins.append(own)
        left -= len(own)
    return bins


def best_fit(pieces: list[int], sizes: np.ndarray, capacity: int) -> Bins:
    """Put each piece, in the order given, into the bin that it fills best, or into a new one."""
    room: list[tuple[int, int]] = []
    bins: Bins = []
    for i, size in zip(pieces, sizes[pieces].tolist()):
        at = bisect_left(room, (size, -1))
        if at == len(room):
            bins.append([])
            free, k = capacity, len(bins) - 1
        else:
            free, k = room.pop(at)
        bins[k].append(i)
        insort(room, (free - size, k))
    return bins


def fills(bins: Bins, sizes: np.ndarray) -> np.ndarray:
    """How much each bin holds."""
    return np.bincount(np.repeat(np.arange(len(bins)), [len(b) for b in bins]), sizes[np.concatenate(bins)], len(bins))


def cross(a: Bins, b: Bins, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> Bins:
    """A child of two solutions: half of the fullest bins of ``b`` go whole into ``a``.

    Of ``a`` only its own fullest bins stay, unless they hold one of the same
    pieces.  The pieces displaced by this are packed anew, each with those that
    fit it best.
    """
    full_a, full_b = (np.flatnonzero(f == f.max()) for f in (fills(a, sizes), fills(b, sizes)))
    chosen = [b[k] for k in rng.permutation(full_b)[:-(-len(full_b) // 2)]]
    brought = {i for own in chosen for i in own}
    kept = chosen + [a[k] for k in full_a if brought.isdisjoint(a[k])]
    displaced = np.ones(len(sizes), bool)
    displaced[np.concatenate(kept)] = False
    loose = np.flatnonzero(displaced)
    return kept + [loose[own].tolist() for own in exact_fill(sizes[loose], capacity, rng)]


def evolve(sizes: np.ndarray, capacity: int, pool: list[Bins], rng: np.random.Generator,
           generations: int = GENERATIONS, population: int = POPULATION) -> list[Bins]:
    """Evolve solutions from ``pool``, or from packings in random order; returns them best first.

    If they don't reach the least number of bins, a solution built without
    parents joins them, so the best is never worse than that one.
    """
    def worth(bins: Bins):
        return len(bins), -(fills(bins, sizes) ** 2).sum()

    bound = least_bins(sizes, capacity)
    pool = sorted(pool or [best_fit(rng.permutation(len(sizes)).tolist(), sizes, capacity) for _ in range(population)], key=worth)
    for _ in range(generations):
        if len(pool[0]) <= bound or len(pool) < 2:
            break
        a, b = sorted(rng.permutation(len(pool))[:2])
        pool = sorted([*pool, cross(pool[a], pool[b], sizes, capacity, rng)], key=worth)[:population]
    if len(pool[0]) > bound:
        pool = sorted([*pool, exact_fill(sizes, capacity, rng)], key=worth)
    return pool


def pack_pieces(pieces: DataFrame, size: int = 2048, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    Each sequence holds at most ``size`` tokens without gaps.  Full pieces are
    sequences by themselves.  The rest are dealt evenly into blocks of about
    ``block_pieces``, so the loss against packing all at once is below one
    sequence for each block.  ``pieces`` is read more than once: pass a stored
    table.
    """
    spark = pieces.sparkSession
    folder = fresh_path(spark, "packing")
    names = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    numbered = pieces.select(F.struct(*names).alias("row"), F.monotonically_increasing_id().alias("number"))
    numbered.write.parquet(f"{folder}/pieces")
    numbered = spark.read.schema(numbered.schema).parquet(f"{folder}/pieces")
    full, rest = numbered.where(F.col("row.length") >= size), numbered.where(F.col("row.length") < size)
    count = max(1, round(rest.count() / block_pieces))
    blocks = rest.groupBy(F.pmod(F.xxhash64("number"), F.lit(count)).alias("block")).agg(F.collect_list("row").alias("rows"))
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(blocks.schema).parquet(f"{folder}/blocks").repartition(count, "block")

    state = "block bigint, island int, sizes array<bigint>, pool array<array<int>>"
    kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int32()))]

    def live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], int)
                pool = []
                for places in row["pool"] or []:  # the bin of each piece
                    order = np.argsort(places, kind="stable")
                    edges = np.flatnonzero(np.diff(np.array(places)[order])) + 1
                    pool.append([b.tolist() for b in np.split(order, edges)])
                rng = np.random.default_rng([row["block"], row["island"], len(pool)])
                best = []
                for bins in evolve(sizes, size, pool, rng)[:2]:
                    places = np.zeros(len(sizes), np.int32)
                    for k, own in enumerate(bins):
                        places[own] = k
                    best.append(places)
                out.append((row["block"], row["island"], row["sizes"], best))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["block", "island", "sizes", "pool"])

    islands = F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")
    lived = blocks.select("block", islands, F.transform("rows", lambda r: r["length"]).alias("sizes"),
                          F.array().cast("array<array<int>>").alias("pool")).repartition(count * ISLANDS, "block", "island").mapInArrow(live, state)
    for _ in range(ROUNDS - 1):
        # the best of each island stay and also go to the next one
        best = F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("island")
        lived = (lived.select("block", best, "sizes", "pool").repartition(count * ISLANDS, "block", "island").groupBy("block", "island")
                 .agg(F.first("sizes").alias("sizes"), F.flatten(F.collect_list("pool")).alias("pool")).mapInArrow(live, state))
    fewest = lived.select("block", F.get("pool", F.lit(0)).alias("places")).groupBy("block").agg(
        F.min_by("places", F.struct(F.array_max("places"), F.col("places"))).alias("places"))

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = []
            for places, sizes in zip(batch.column("places").to_pylist(), batch.column("sizes").to_pylist()):
                ends: dict[int, int] = {}
                own = []
                for k, n in zip(places, sizes):
                    own.append(ends.get(k, 0))
                    ends[k] = own[-1] + n
                offsets.append(own)
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("places"), pa.array(offsets, pa.list_(pa.int64()))],
                                             ["block", "places", "offsets"])

    placed = (blocks.select("block", F.transform("rows", lambda r: r["length"]).alias("sizes")).join(fewest, "block")
              .select("block", "places", "sizes").mapInArrow(lay, "block bigint, places array<int>, offsets array<bigint>"))
    packed = (blocks.join(placed, "block").select("block", F.explode(F.arrays_zip("rows", "places", "offsets")).alias("x"))
              .select("x.rows.*", (F.col("block") * F.lit(1 << 32) + F.col("x.places")).alias("sequence_id"),
                      F.col("x.offsets").alias("offset")))
    return packed.unionByName(full.select("row.*", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")))


def vocabulary_path(folder: str | None = None) -> str:
    """The token ranks in a folder of public tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
