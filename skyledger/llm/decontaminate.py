"""Find passages of benchmark items inside training documents.

An exact set join with prefix filtering.  The words of an item are ordered by
how rare they are in the corpus; each window of the item is filed under its
rarest word, the one token that a text holding the window can't be without.
Only places in a document with such a word are looked at, only where enough
words remain on either side, and there the words themselves are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.batches import ascii_cut_words, utf8

WINDOW = 10
BLOCK_BYTES = 32 * 1024 * 1024


class Index(NamedTuple):
    """Items' words and ids, and the places of the words that windows are filed under."""

    words: list[list[bytes]]
    ids: list[list[str]]
    places: dict[bytes, list[tuple[int, int]]]
    window: int


def build_index(items: dict[tuple[bytes, ...], list[str]], counts: dict[bytes, int], window: int) -> Index:
    """File each window of the items under its rarest word."""
    words, ids, places = [], [], defaultdict(list)
    for text, names in items.items():
        n = min(window, len(text))
        last = -1
        for start in range(len(text) - n + 1):
            rarest = min(range(start, start + n), key=lambda i: (counts.get(text[i], 0), text[i], i != last, i))
            if rarest != last:
                places[text[rarest]].append((len(words), rarest))
                last = rarest
        words.append(list(text))
        ids.append(names)
    return Index(words, ids, dict(places), window)


def matches(words: list[bytes], index: Index) -> Iterator[tuple[int, int, int]]:
    """(item, start, end) of each maximal run of words that an item and the text share, if a window fits in it."""
    places, done = index.places, {}
    for p in [i for i, w in enumerate(words) if w in places]:
        for item, q in places[words[p]]:
            text = index.words[item]
            need = min(index.window, len(text))
            left, right = min(p, q), min(len(words) - p, len(text) - q)
            if left + right < need or done.get((item, p - q), -1) > p:
                continue
            a, b = 1, 1
            while a <= left and words[p - a] == text[q - a]:
                a += 1
            while b < right and words[p + b] == text[q + b]:
                b += 1
            done[item, p - q] = p + b
            if a + b - 1 >= need:
                yield item, p - a + 1, p + b


def _blocks(items: DataFrame, item_id: str, text: str) -> list[DataFrame]:
    """The items in blocks that each fit in memory; one block unless the benchmark is very large."""
    named = items.select(F.col(f"`{item_id}`").cast("string").alias("id"), F.col(f"`{text}`").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    return [named.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i) for i in range(count)]


def _word_counts(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often the whole corpus has each word of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for t in utf8(batch, "text"):
                found.update(filter(known.value.__contains__, ascii_cut_words(t)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word binary, n bigint")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` to the documents.

    A window is ``window`` consecutive words of an item, or the whole item if
    it is shorter; ``n_hit`` counts the document's words inside any occurrence
    of a window, and ``items`` lists the ids, as text, of the items concerned.
    Null or wordless texts have no words and no hits; wordless items match
    nothing; items without an id count as hits but aren't listed.  Repeated
    documents and items are each judged alike.  Input columns of these names
    are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items", "_hit")]
    out = docs.select(*(F.col(f"`{c}`") for c in kept), F.lit(None).cast("array<int>").alias("_hit"),
                      F.array().cast("array<string>").alias("items"), F.lit(0).cast("bigint").alias("n_words"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    for block in _blocks(items, item_id, item_text):
        texts = defaultdict(list)
        for row in block.collect():  # a block is bounded in size
            if words := tuple(ascii_cut_words(row.text.encode() if row.text else None)):
                texts[words] += [row.id] if row.id is not None else []
        counts = _word_counts(docs, text, {w for t in texts for w in t}) if texts else {}
        index = docs.sparkSession.sparkContext.broadcast(build_index(texts, counts, window))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits, names, sizes = [], [], []
                before = zip(batch.column("_hit").to_pylist(), batch.column("items").to_pylist())
                for t, (hit, ids) in zip(utf8(batch, text), before):
                    words = ascii_cut_words(t)
                    found = list(matches(words, index.value))
                    if found:
                        spans = [np.arange(a, b) for _, a, b in found] + [np.array(hit or [], int)]
                        hit = np.unique(np.concatenate(spans)).tolist()
                        ids = sorted({*ids, *(i for item, _, _ in found for i in index.value.ids[item])})
                    hits.append(hit)
                    names.append(ids)
                    sizes.append(len(words))
                columns = [batch.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string())),
                     pa.array(sizes, pa.int64())], [*kept, "_hit", "items", "n_words"])

        out = out.mapInArrow(search, schema)
    n_hit = F.coalesce(F.array_size("_hit"), F.lit(0)).cast("long")
    return out.select(*(F.col(f"`{c}`") for c in kept), "n_words", n_hit.alias("n_hit"), "items")
