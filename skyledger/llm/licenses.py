"""Find licence texts inside documents.

A text is compared with licence templates by the Dice coefficient over pairs
of neighbouring words, after case, punctuation and layout are taken away.
Size bounds prune first: a template that shares too few pairs with the whole
text to reach the threshold anywhere is never compared, nor is one that no
stretch could reach if repeated pairs counted in full.  For the others, all
passages like the template are found in one walk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.llm.batches import ascii_cut_words, small_batches, utf8
from skyledger.llm.license_texts import TEMPLATES

THRESHOLD = 0.8


class Template(NamedTuple):
    """A licence's name and how often its text has each pair of words."""

    name: str
    pairs: Counter
    size: int


class Found(NamedTuple):
    """A licence in a text: its likeness to the template and its words' place."""

    license: str
    dice: float
    start: int
    end: int


def prepare(texts: dict[str, str]) -> list[Template]:
    """Templates from licence texts by name; texts of fewer than two words are left out."""
    pairs = {name: Counter(word_pairs(ascii_cut_words(text.encode()))) for name, text in texts.items()}
    return [Template(name, p, p.total()) for name, p in sorted(pairs.items()) if p]


def word_pairs(words: list[bytes]) -> list[tuple[bytes, bytes]]:
    return list(zip(words, words[1:]))


def may_reach(places: list[int], template: Template, threshold: float) -> bool:
    """Whether any stretch could reach the threshold if each pair counted however often it repeats.

    Dice reaches the threshold t in a stretch of n pairs, m of them shared with
    a template of s pairs, if 2m - tn >= ts; so each shared pair counts 2 - t
    and each other one -t.
    """
    total, last = 0.0, -1
    for i in places:
        total = max(total - threshold * (i - last - 1), 0.0) + 2 - threshold
        last = i
        if total >= threshold * template.size - 1e-6:
            return True
    return False


def passages(pairs: list[tuple[bytes, bytes]], places: list[int], template: Template, threshold: float) -> list[tuple[int, int]]:
    """The separate stretches of pairs that together exceed ``threshold`` by most, as start and end.

    A pair counts up to its number in the template within each stretch.  Stretches
    start and end at shared pairs, given by ``places``, and none that reaches the
    threshold is longer than (2 - t) / t templates.
    """
    at = np.array(places)
    first = np.searchsorted(at, at - template.size * (2 - threshold) / threshold)
    sums = np.zeros(len(at))  # of the stretch from each place on, with the best ones before it
    best, chosen = [0.0], []
    seen: dict[tuple[bytes, bytes], list[int]] = {}
    for k, i in enumerate(places):
        sums[k] = best[k] + threshold * (i - template.size) + 1e-6
        own, most = seen.setdefault(pairs[i], []), template.pairs[pairs[i]]
        low = max(own[-most] + 1 if len(own) >= most else 0, first[k])
        own.append(k)
        sums[low:k + 1] += 2
        start = int(first[k] + sums[first[k]:k + 1].argmax())
        total = sums[start] - threshold * (i + 1)
        better = total > best[k]
        best.append(total if better else best[k])
        chosen.append(start if better else -1)
    found, k = [], len(places) - 1
    while k >= 0:
        if chosen[k] >= 0:
            found.append((places[chosen[k]], places[k] + 1))
            k = chosen[k]
        k -= 1
    return found[::-1]


def scan(words: list[bytes], templates: list[Template], known: frozenset, threshold: float = THRESHOLD) -> list[Found]:
    """All passages of a text that are like a licence, best first.

    Where several templates fit the same passage, the one that exceeds the
    threshold by most words is kept.
    """
    pairs = word_pairs(words)
    hits = [i for i, p in enumerate(pairs) if p in known]
    found = []
    for t in templates:
        if len(hits) < t.size * threshold / (2 - threshold):
            continue
        places = [i for i in hits if pairs[i] in t.pairs]
        if len(places) < t.size * threshold / (2 - threshold):
            continue
        if not may_reach(places, t, threshold):
            continue
        for start, end in passages(pairs, places, t, threshold):
            shared = (Counter(pairs[start:end]) & t.pairs).total()
            dice = 2 * shared / (end - start + t.size)
            if dice >= threshold:
                found.append(((dice - threshold) * (end - start + t.size), Found(t.name, dice, start, end + 1)))
    kept: list[Found] = []
    for _, f in sorted(found, key=lambda x: (-x[0], x[1].license, x[1].start)):
        if all(2 * (min(f.end, k.end) - max(f.start, k.start)) <= min(f.end - f.start, k.end - k.start) for k in kept):
            kept.append(f)
    return sorted(kept, key=lambda f: (-f.dice, f.license, f.start))


def find_licenses(docs: DataFrame, text: str = "text", texts: dict[str, str] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Add ``licenses`` to the documents: an array of (license, dice, start, end).

    Start and end count words.  ``texts`` gives the templates by name; common
    licences and licence notices are the default.  Null, empty and unlicensed
    texts get an empty array.  An input column of that name is replaced; rows
    are neither dropped nor merged.
    """
    templates = prepare(TEMPLATES if texts is None else texts)
    known = frozenset(p for t in templates for p in t.pairs)
    shared = docs.sparkSession.sparkContext.broadcast((templates, known))
    kept = [c for c in docs.columns if c.lower() != "licenses"]
    found = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("dice", T.DoubleType()),
                                      T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in kept), T.StructField("licenses", found)])
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            rows = [[f._asdict() for f in scan(ascii_cut_words(t), *shared.value, threshold)] for t in utf8(batch, text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(rows, kind)], [*kept, "licenses"])

    return docs.select(*(f"`{c}`" for c in kept)).mapInArrow(search, schema)
