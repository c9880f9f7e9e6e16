"""Label the languages of a text, span by span.

Every word is scored for each language that is written in the word's script,
by the language's common beginnings, endings and letter groups.  The best path
through these scores (Viterbi), in which changing language costs a fixed
amount, cuts a mixed text into spans of one language each.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.batches import small_batches

#: Long runs of letters, as scripts without spaces have them, are cut into several words.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,39}")
SWITCH = 12.0
#: First code points of blocks of letters, and the script they belong to.
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
           (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"))
_STARTS = [start for start, _ in SCRIPTS]


def script_of(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def letter_groups(word: str) -> list[str]:
    """Groups of three letters, with ``<`` and ``>`` marking the ends of the word."""
    w = f"<{word}>"
    return [w[i:i + 3] for i in range(len(w) - 2)]


class LanguageModel(NamedTuple):
    """Languages, which of them are written in each script, and scores of letter groups.

    ``groups`` gives the row of ``scores`` for each letter group; row 0 is for
    groups that are not known.
    """

    languages: list[str]
    scripts: dict[str, np.ndarray]
    groups: dict[str, int]
    scores: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row for each word with a score for each language, 0 for the best.

        Languages not written in the word's script are out, unless no language
        is.
        """
        known, numbers = self.groups.get, []
        edges = np.zeros(len(words), int)
        for i, word in enumerate(words):
            edges[i] = len(numbers)
            numbers += [known(g, 0) for g in letter_groups(word)]
        total = np.add.reduceat(self.scores[numbers], edges)
        names = list(self.scripts)
        table = np.array([*self.scripts.values(), np.ones(len(self.languages), bool)])
        place = dict(zip(names, range(len(names))))
        written = table[[place.get(script_of(w), len(names)) for w in words]]
        total = np.where(written, total, -np.inf)
        return np.maximum(total - total.max(1, keepdims=True), -50).astype(np.float32)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", most_rows: int = 3_000,
                    most_groups: int = 15_000) -> LanguageModel:
    """Learn from texts with a known language.

    Of each language at most about ``most_rows`` rows are used, picked by a hash
    of their text, and the ``most_groups`` most frequent letter groups are kept,
    so a rare language is learnt however many texts the others have.  Rows with
    a null text or language are left out.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"), F.min(place).alias("first"))
    sample = rows.join(F.broadcast(sizes), "lang").where(
        (place * F.col("rows") < F.lit(most_rows * 1_000_003)) | (place == F.col("first"))).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = Counter()
            for t, la in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.update((la, w) for w in WORD.findall(t.lower()))
            groups = Counter()
            for (la, w), n in words.items():
                groups[la, "script", script_of(w)] += n
                for g in letter_groups(w):
                    groups[la, "group", g] += n
            keys = list(zip(*groups)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([*(pa.array(k, pa.string()) for k in keys), pa.array(groups.values(), pa.int64())],
                                             ["lang", "kind", "item", "n"])

    counts = (sample.mapInArrow(count, "lang string, kind string, item string, n bigint")
              .groupBy("kind", "item", "lang").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= most_groups).orderBy(F.desc("n"), "kind", "item", "lang").collect()
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32))
    column = {la: i for i, la in enumerate(languages)}
    scripts, groups = {}, {}
    for r in rows:
        into = scripts if r.kind == "script" else groups
        into.setdefault(r.item, np.zeros(len(languages), np.float32))[column[r.lang]] = r.n
    counts = np.array([np.zeros(len(languages), np.float32), *groups.values()]) + np.float32(0.5)
    shares = {k: v / np.maximum(sum(scripts.values()), 1) for k, v in scripts.items()}
    return LanguageModel(languages, {k: v >= 0.001 for k, v in shares.items() if (v >= 0.001).any()},
                         {g: i for i, g in enumerate(groups, 1)}, np.log(counts / counts.sum(0, dtype=float)).astype(np.float32))


def best_path(scores: np.ndarray, starts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word of many texts, by Viterbi over all texts at once.

    ``scores`` has a row for each word and a column for each language; text i
    has the rows from ``starts[i]`` up to ``starts[i + 1]``.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = starts[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with more than t words come first
    came = np.zeros(scores.shape, np.int16)  # the language before each word, if the word has that of its column
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t in range(longest):
        k = alive[t]
        at, now = begin[:k] + t, total[:k]
        top = now.argmax(1)
        best = now[np.arange(k), top][:, None] - switch
        change = best > now
        came[at] = np.where(change, top[:, None].astype(np.int16), own)
        now = np.where(change, best, now) + scores[at]
        total[:k] = now - now.max(1, keepdims=True)
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(1).astype(np.int16)
    for t in range(longest - 1, -1, -1):
        k = alive[t]
        at = begin[:k] + t
        path[at] = state[:k]
        state[:k] = came[at, state[:k]]
    return path


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", switch: float = SWITCH) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to the documents.

    ``lang_spans`` lists (lang, first word, last word + 1, letters) in order;
    ``lang_pred`` is the language with the most letters, ties going to the
    first in the alphabet, and ``score`` its share of them.  Null texts and
    texts without a letter get ``und``, 0 and no spans, as do all texts if the
    model knows no language.  Input columns of these names are replaced.
    """
    added = ("lang_pred", "score", "lang_spans")
    kept = [c for c in docs.columns if c.lower() not in added]
    span = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType()), T.StructField("letters", T.IntegerType())]))
    schema = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in kept] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("lang_spans", span)])
    arrow_span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("letters", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        number: dict[str, int] = {}  # words seen, by their row in the table of scores
        table = np.zeros((0, len(m.languages)), np.float32)
        for batch in small_batches(batches, text):
            if len(number) * max(len(m.languages), 4) > 4_000_000:
                number.clear()
            texts = [WORD.findall(t.lower()) if t else [] for t in batch.column(text).to_pylist()]
            new = [w for w in {w for words in texts for w in words} if w not in number]
            if new:
                first = len(number)
                number.update(zip(new, range(first, first + len(new))))
                step = 1 + 1_000_000 // len(m.languages)
                table = np.concatenate([table[:first], *(m.word_scores(new[i:i + step]) for i in range(0, len(new), step))])
            ids = [number[w] for words in texts for w in words]
            starts = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
            path = best_path(table[ids], starts, switch) if ids else np.zeros(0, np.int16)
            names, scores, spans = [], [], []
            for words, a, b in zip(texts, starts, starts[1:]):
                if a == b:
                    names.append("und"), scores.append(0.0), spans.append([])
                    continue
                own = path[a:b]
                letters = np.fromiter(map(len, words), int, b - a)
                cuts = np.flatnonzero(np.diff(own)) + 1
                edges = [0, *cuts.tolist(), len(words)]
                sums = np.add.reduceat(letters, edges[:-1])
                spans.append([{"lang": m.languages[own[s]], "start": s, "end": e, "letters": int(n)}
                              for s, e, n in zip(edges, edges[1:], sums)])
                by = np.bincount(own, letters, len(m.languages))
                names.append(m.languages[int(by.argmax())]), scores.append(float(by.max() / by.sum()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(spans, arrow_span)], [*kept, *added])

    if not model.languages:
        return docs.select(*(F.col(f"`{c}`") for c in kept), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast(span).alias("lang_spans"))
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(label, schema)
