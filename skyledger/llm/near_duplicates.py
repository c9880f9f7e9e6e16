"""Group documents that are copies of each other, exactly or nearly.

Texts are compared as multisets of five-word runs by their weighted Jaccard
similarity.  BagMinHash signatures estimate it without bias: every run of words
owns Poisson processes over its possible counts, the points below its actual
count compete for the slots of the signature, and two texts agree on a slot
with just the probability of their similarity.  Bands of slots bring likely
copies together; a link counts only once the multisets themselves overlap
enough, and linked texts form a class.

A bucket of many texts is not compared pair by pair at first.  Its texts are
held against two of them: the one that shares the most buckets with others,
which lies at the centre of a group of copies, and one picked at random,
another for each band.  That joins most copies.  Texts of buckets that still
hold several classes are then compared wherever they share one of their rarest
runs, as any two texts above the threshold must; pairs within a class are
passed over, for they can join nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components
from skyledger.session import fresh_path

SHINGLE = 5
BANDS, ROWS = 25, 5
BROADCAST_ROWS = 2_000_000
WORDS_AT_ONCE = 400_000
COUNTER_BITS = 20
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, starts: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of runs of words, sorted by text: 16 bits of text number, 48 of hash.

    ``words`` has the word hashes of at most 65,536 texts, text i from
    ``starts[i]`` up to ``starts[i + 1]``.  A text shorter than ``size`` is one
    run; a text without words has none.
    """
    counts = np.diff(starts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(starts[1:], counts) - np.arange(len(words))  # words from here to the text's end
    run = np.zeros(len(words), np.uint64)
    for i in range(size):
        run = mix(run + np.where(left > i, padded[i:i + len(words)], np.uint64(0)) + _STEP)
    first = np.arange(len(words)) == np.repeat(starts[:-1], counts)
    keep = (left >= size) | first
    return np.sort((text[keep].astype(np.uint64) << np.uint64(48)) | (run[keep] >> np.uint64(16)))


def bag_minhash(keys: np.ndarray, weights: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """BagMinHash signatures, a row for each text; two agree on a slot in the share of their weighted Jaccard similarity.

    ``keys`` are distinct (text, element) numbers as ``shingles`` makes them and
    ``weights`` their whole counts.  Counts are split into the ranges [0, 1),
    [1, 2), [2, 4), [4, 8) and so on, each with a Poisson process of its own;
    points at or above the element's count are passed over.
    """
    text = (keys >> np.uint64(48)).astype(np.int64)
    element = keys & np.uint64((1 << 48) - 1)
    levels = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    text, element, weight = (np.repeat(x, levels) for x in (text, element, weights))
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    state = mix(element * np.uint64(64) + level.astype(np.uint64))
    time = np.zeros(len(state))
    best = np.full(texts * slots, np.inf)
    while len(state):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log1p((draw >> np.uint64(11)).astype(float) * -(2.0**-53)) / width
        draw = mix(draw ^ _STEP)
        slot = (draw >> np.uint64(32)).astype(np.int64) % slots
        below = low + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % width < weight
        np.minimum.at(best, (text * slots + slot)[below], time[below])
        present = np.zeros(texts, bool)
        present[text] = True
        most = np.full(texts, -np.inf)
        most[present] = best.reshape(texts, slots)[present].max(1)
        alive = time < most[text]
        text, state, time, low, width, weight = (x[alive] for x in (text, state, time, low, width, weight))
    return best.reshape(texts, slots)


def sketch(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """For each text the keys of its bands, and its multiset as hashes, each repeat of a run with a hash of its own."""
    texts = len(starts) - 1
    runs = shingles(words, starts)
    first = np.flatnonzero(np.diff(runs, prepend=~runs[:1])) if len(runs) else np.zeros(0, int)
    counts = np.diff(first, append=len(runs))
    signature = bag_minhash(runs[first], counts, texts, BANDS * ROWS).view(np.uint64).reshape(texts, BANDS, ROWS)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (texts, BANDS))
    for i in range(ROWS):
        bands = mix(bands * _STEP + signature[:, :, i])
    repeat = np.arange(len(runs)) - np.repeat(first, counts)
    own = mix((runs & np.uint64((1 << 48) - 1)) + repeat.astype(np.uint64) * _STEP).astype(np.uint32)
    edges = np.searchsorted(runs >> np.uint64(48), np.arange(texts + 1, dtype=np.uint64))
    return bands.view(np.int64), [own[a:b].tobytes() for a, b in zip(edges, edges[1:])]


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two multisets from ``sketch``."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = np.sort(np.concatenate([np.unique(x), np.unique(y)]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(len(both) - shared, 1)


def _sketches(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Id, digest, bands and multiset of every document."""
    body = F.col(f"`{text}`")
    words = F.transform(F.array_remove(F.split(F.lower(body), NOT_WORD), ""), lambda w: F.xxhash64(w))
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.unhex(F.md5(body)).alias("digest"), words.alias("words"))
    schema = rows.select("id", "digest").withColumns({
        "bands": F.lit(None).cast("array<bigint>"), "bag": F.lit(None).cast("binary")}).schema

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            counts = np.nan_to_num(pa.compute.list_value_length(whole.column("words")).to_numpy(zero_copy_only=False)).astype(np.int64)
            # cut so that each part has a bounded number of words, or a single text
            cuts = np.flatnonzero(np.diff(np.cumsum(counts) // WORDS_AT_ONCE)) + 1
            for a, b in zip([0, *cuts], [*cuts, whole.num_rows]):
                batch, sizes = whole.slice(a, b - a), counts[a:b]
                lists = batch.column("words")
                bands, bags = sketch(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64),
                                     np.concatenate([[0], np.cumsum(sizes)]))
                full = sizes > 0
                offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"), batch.column("digest"), pa.ListArray.from_arrays(offsets, bands[full].ravel()),
                    pa.array(bags, pa.binary())], ["id", "digest", "bands", "bag"])

    return rows.mapInArrow(make, schema)


def rarest(bag: bytes, counts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest elements of a multiset from ``sketch``, and how many elements are left from each on.

    There are just so many that two multisets of ``threshold`` similarity share
    one of them.  ``counts`` tells how common elements are, by their first bits;
    equally common ones are ordered by their value.
    """
    own = np.unique(np.frombuffer(bag, np.uint32))
    ordered = np.sort(counts[own >> np.uint32(32 - COUNTER_BITS)].astype(np.uint64) << np.uint64(32) | own)
    needed = int(np.ceil(threshold * len(own) - 1e-6))
    most = min(len(own) - needed + 1, len(own))
    return ordered[:most].astype(np.uint32), len(own) - np.arange(most)


def _counts(bags: DataFrame) -> np.ndarray:
    """How many elements the multisets have with each value of the first bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for bag in batch.column("bag").to_pylist():
                np.add.at(total, np.frombuffer(bag, np.uint32) >> np.uint32(32 - COUNTER_BITS), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(total[slots])], ["slot", "n"])

    found = bags.select("bag").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return np.minimum(counts, (1 << 32) - 1).astype(np.uint32)


def _rare_elements(bags: DataFrame, threshold: float) -> DataFrame:
    """A row for each of the rarest elements of each text: ``digest``, ``root``, ``element``, ``left`` and ``size``."""
    counts = bags.sparkSession.sparkContext.broadcast(_counts(bags))

    def list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                found = [rarest(b, counts.value, threshold) for b in batch.column("bag").to_pylist()]
                row = np.repeat(np.arange(len(found)), [len(e) for e, _ in found])
                element, left = (np.concatenate(x) for x in zip(*found))
                size = np.array([n[0] if len(n) else 0 for _, n in found])[row]
                yield pa.RecordBatch.from_arrays([
                    batch.column("digest").take(pa.array(row)), batch.column("root").take(pa.array(row)),
                    pa.array(element.view(np.int32)), pa.array(left, pa.int32()), pa.array(size, pa.int32())],
                    ["digest", "root", "element", "left", "size"])

    return bags.select("digest", "root", "bag").mapInArrow(
        list_elements, "digest binary, root binary, element int, left int, size int")


def _pairs_across(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts of different classes that share a rare element and may reach the threshold.

    In every such pair one text is outside the element's most frequent class, so
    only those are held against all.
    """
    common = (rare.groupBy("element", "root").agg(F.count("*").alias("n")).groupBy("element")
              .agg(F.max_by("root", F.struct("n", "root")).alias("most"), F.count("*").alias("classes"))
              .where("classes > 1").select("element", "most"))
    a = rare.join(common, "element").where("root != most").alias("a")
    b = rare.alias("b")
    # from the first shared element on, no more can be shared than is left of either text
    enough = F.least("a.left", "b.left") * (1 + threshold) >= (F.col("a.size") + F.col("b.size")) * threshold - 1e-6
    return a.join(b, (F.col("a.element") == F.col("b.element")) & (F.col("a.root") != F.col("b.root")) & enough).select(
        F.least("a.digest", "b.digest").alias("src"), F.greatest("a.digest", "b.digest").alias("dst")).distinct()


def _small(rows: DataFrame) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def group_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Return each document's id, ``class_id`` and ``class_size``.

    ``class_id`` is the smallest id of the documents in the class.  Pairs within
    a class aren't all compared, so there is no count of a text's links.
    Documents whose texts are equal are always in one class, texts without
    words included; a document with a null text is alone.  Repeated rows are
    all returned.  Intermediate tables go to the session's shared folder.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "near-duplicates")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    sketches = store(_sketches(docs, id_column, text), "sketches")
    banded = sketches.select(F.explode("bands").alias("band"), "digest")
    shared = store(banded.groupBy("band").agg(F.min("digest").alias("a"), F.max("digest").alias("b"))
                   .where("a != b").select("band"), "shared")
    members = store(banded.join(_small(shared), "band").distinct(), "members")
    sizes = members.groupBy("band").agg(F.count("*").alias("n"))
    spread = members.join(sizes, "band").groupBy("digest").agg(F.sum(F.log2("n")).alias("spread"))
    hubs = members.join(spread, "digest").groupBy("band").agg(
        F.max_by("digest", F.struct("spread", "digest")).alias("hub"),
        F.min_by("digest", F.xxhash64("band", "digest")).alias("any"))
    pairs = store(members.join(hubs, "band").select("digest", F.explode(F.array("hub", "any")).alias("other"))
                  .where("digest != other").select(F.least("digest", "other").alias("src"), F.greatest("digest", "other").alias("dst"))
                  .distinct(), "pairs")
    wanted = store(members.select("digest").distinct(), "wanted")
    bags = store(sketches.select("digest", "bag").join(_small(wanted), "digest", "left_semi").dropDuplicates(["digest"]), "bags")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similarity(a, b) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]
            yield batch.select(["src", "dst"]).filter(pa.array([s >= threshold for s in alike], pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(bags.select(F.col("digest").alias("src"), F.col("bag").alias("a")), "src")
                .join(bags.select(F.col("digest").alias("dst"), F.col("bag").alias("b")), "dst"))
        return both.select("src", "dst", "a", "b").mapInArrow(compare, "src binary, dst binary")

    links = store(verified(pairs), "links")
    stars = store(connected_components(links).select(F.col("node").alias("digest"), F.col("label").alias("root")), "stars")
    rooted = store(members.join(stars, "digest", "left").select("band", "digest", F.coalesce("root", "digest").alias("root")), "rooted")
    mixed = store(rooted.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").select("band"), "mixed")
    apart = store(rooted.join(_small(mixed), "band").select("digest", "root").distinct(), "apart")
    rare = store(_rare_elements(bags.join(_small(apart), "digest"), threshold), "rare")
    across = store(_pairs_across(rare, threshold), "across")
    more = store(verified(across), "more")
    ends = (more.join(apart.select(F.col("digest").alias("src"), F.col("root").alias("a")), "src")
            .join(apart.select(F.col("digest").alias("dst"), F.col("root").alias("b")), "dst"))
    joined = connected_components(ends.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    linked = links.unionByName(more).select(F.explode(F.array("src", "dst")).alias("digest")).distinct()
    classes = store(linked.join(stars, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
                    .join(_small(joined.select(F.col("node").alias("root"), "label")), "root", "left")
                    .select("digest", F.coalesce("label", "root").alias("root")), "classes")
    # a null text is told apart by its own id
    rooted = (sketches.select("id", "digest").join(classes, "digest", "left")
              .select("id", F.coalesce("root", "digest").alias("root")))
    named = rooted.groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")).where("class_size > 1")
    alone = F.col("class_id").isNull() | F.col("root").isNull()
    return rooted.join(named, "root", "left").select(
        F.col("id").alias(id_column), F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("class_size")).cast("long").alias("class_size"))
