"""Choose texts that read like a target collection, by importance resampling.

A text's features are its runs of one to three words, hashed to buckets.  A
bucket gains by how much more frequent it is in the target texts than in all
documents; a document weighs the sum of its gains.  Gumbel noise on the weights
makes taking the highest scores a draw without replacement.

Features are hashed in bulk: those of a batch are made distinct, laid out by
length as matrices of bytes, and the checksums of a matrix grow column by column.

A null text has no words.  Every input row comes back once, repeated ones too;
of equal scores the smaller identifier is drawn first.  Input columns named like
an added one are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.batches import small_batches, utf8
from skyledger.operators.dimensional import global_row_number
from skyledger.session import fresh_path

BUCKETS = 10_000
LONGEST_RUN = 3
#: Features with more bytes than this are hashed one by one; text has few of them.
LONG_FEATURE = 200
WORDS_AT_ONCE = 500_000

#: What each byte becomes in a word, 0 where it ends one: digits, letters in lower case, all beyond ASCII.
_IN_WORDS = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 0 for c in range(256)], np.uint8)


def _crc_table() -> np.ndarray:
    """Checksums of single bytes: eight steps of division by the reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of many slices of a byte array."""
    found = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        length = int(lengths[group[0]])
        if length > LONG_FEATURE:
            found[group] = [zlib.crc32(text[s:s + length]) for s in starts[group]]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(text, length)[starts[group]]
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
        found[group] = ~crc
    return found


class Words(NamedTuple):
    """Words of several texts: ``text`` holds them with one space after each; ``owner`` is the place of a word's text."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray


def cut_words(texts: list[bytes | None]) -> Words:
    """Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased."""
    joined = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", np.uint8)
    after = np.cumsum([len(t or b"") + 1 for t in texts])
    letters = _IN_WORDS[joined]
    inside = letters != 0
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # the first byte after a word becomes its space
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    lengths = ends - begins
    closes = np.cumsum(lengths + 1)
    text = letters[kept]
    text[text == 0] = 32
    return Words(text, closes - lengths - 1, closes - 1, np.searchsorted(after, begins, side="right"))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key its number among the distinct ones, and the first place of each distinct key."""
    coded = pa.array(keys).dictionary_encode().indices.to_numpy()
    first = np.full(coded.max(initial=-1) + 1, len(coded), np.int64)
    np.minimum.at(first, coded, np.arange(len(coded)))
    return coded.astype(np.int64), first


def feature_buckets(words: Words, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place of the text, bucket) of every feature, repeats included, in bounded parts."""
    for begin in range(0, len(words.starts), WORDS_AT_ONCE):
        many = min(WORDS_AT_ONCE, len(words.starts) - begin)
        part = slice(begin, begin + many + LONGEST_RUN - 1)  # the last runs reach into the next part
        starts, ends, owner = words.starts[part], words.ends[part], words.owner[part]
        low, high = starts[0], ends[-1]
        offsets = np.append(starts, high + 1) - low
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(words.text[low:high + 1]))])
        word = whole.dictionary_encode().indices.to_numpy().astype(np.int64)
        n_words, run = word.max() + 1, word
        for n in range(LONGEST_RUN):
            if n:  # a run is known by the shorter one before its last word, and that word
                run = run[:len(word) - n] * n_words + word[n:]
            same = owner[:len(run)] == owner[n:]
            run, first = _distinct(run)
            hashed = checksums(words.text, starts[first], ends[first + n] - starts[first]) % buckets
            chosen = same[:many]
            yield owner[:len(run)][:many][chosen], hashed[run[:many][chosen]]


def count_buckets(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches, "text"):
            for _, found in feature_buckets(cut_words(utf8(batch, "text")), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "features": pa.array(total[used])})

    parts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket int, features bigint")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        total[row.bucket] = row.features
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a bucket's share is greater in the target, rounded down; one is added to each count."""
    s, t, buckets = float(documents.sum()), float(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((float(b) + 1) * (s + buckets) / ((float(a) + 1) * (t + buckets))))
                     for a, b in zip(documents, target)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the text by its number of words (``n_words``) and features (``n_features``) and its ``weight``."""
    added = ["n_words", "n_features", "weight"]
    kept = [c for c in docs.columns if c != text and c.lower() not in added]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], *(T.StructField(c, T.LongType()) for c in added)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            words, n = cut_words(utf8(batch, "_text")), batch.num_rows
            features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for owner, found in feature_buckets(words, len(gains)):
                features += np.bincount(owner, minlength=n)
                np.add.at(weight, owner, gains[found])
            numbers = [np.bincount(words.owner, minlength=n), features, weight]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x) for x in numbers)], names=schema.names)

    return rows.mapInArrow(measure, schema)


def gumbel_noise(identifier: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, rounded down, drawn by the hash of the seed and the row's identifier."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), identifier.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, likelier the more they read like the target.

    The text is replaced by ``n_words``, ``n_features``, ``weight`` and ``score``;
    ``rank`` numbers the drawn documents from the highest score on and is null
    for the others.
    """
    gains = bucket_gains(count_buckets(docs, text), count_buckets(target, text))
    folder = fresh_path(docs.sparkSession, "importance")
    noise = F.coalesce(gumbel_noise(F.col(f"`{identifier}`"), seed), F.lit(0))
    others = [c for c in docs.columns if c.lower() not in ("score", "rank", "_place")]
    weigh(docs.select(*(F.col(f"`{c}`") for c in others)), gains, text).withColumn(
        "score", F.col("weight") + noise).write.parquet(folder)  # weighed once, read twice
    weighed = docs.sparkSession.read.parquet(folder)
    enough = F.col("n_words") >= least_words
    drawn = percent * weighed.where(enough).count() // 100
    order = [enough.desc(), F.col("score").desc(), F.col(f"`{identifier}`").asc_nulls_last()]
    placed = global_row_number(weighed, order, name="_place")
    return placed.withColumn("rank", F.when(F.col("_place") <= drawn, F.col("_place"))).drop("_place")
