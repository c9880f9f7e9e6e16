"""Score texts for toxicity, learning from confirmed toxic texts and unlabelled ones.

Toxic texts are confirmed one by one, while a text without that mark may still
be toxic.  So the classifier isn't told that the rest is clean: it minimises
the non-negative positive-unlabelled risk, in which the share of toxic texts
corrects what the unlabelled ones contribute, and which is kept from falling
below zero, where it would only fit noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.batches import ascii_cut_words, utf8

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class ToxicityModel(NamedTuple):
    """Weight of each telling word, and the score of a text with none of them."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a null text counts as empty."""
        words = set(ascii_cut_words(text.lower().encode() if text else None))
        return float(_sigmoid(self.bias + sum(self.weights[w] for w in self.weights.keys() & words)))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_nonnegative_pu(rows: np.ndarray, words: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, n_words: int,
                       prior: float, steps: int = 800, rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Fit a logistic classifier on sparse texts by non-negative PU risk.

    ``rows`` and ``words`` are the places of ones in the matrix of texts by
    words.  ``positive`` marks the confirmed texts and ``unlabelled`` those that
    stand for the whole corpus; a text may be both.
    """
    w = np.zeros(n_words + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    n_pos, n_all = max(positive.sum(), 1), max(unlabelled.sum(), 1)
    for step in range(1, steps + 1):
        p = _sigmoid(w[-1] + np.bincount(rows, w[words], len(positive)))
        loss_clean = -np.log(np.maximum(1 - p, 1e-12))  # of calling a text clean
        rest = loss_clean[unlabelled].sum() / n_all - prior * loss_clean[positive].sum() / n_pos
        # slope of the risk for each text's score
        toxic = np.where(positive, prior * (p - 1) / n_pos, 0)
        clean = np.where(unlabelled, p / n_all, 0) - np.where(positive, prior * p / n_pos, 0)
        slope = toxic + clean if rest >= 0 else -clean
        grad = np.append(np.bincount(words, slope[rows], n_words), slope.sum()) + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                   label: str = "toxic", most_rows: int = 60_000, least_texts: int = 5, least_z: float = 4.0) -> ToxicityModel:
    """Learn from the documents that ``labels`` confirms as toxic and from unlabelled ones.

    A document is confirmed if any of its rows in ``labels`` has a ``label`` of 1.
    The unlabelled texts are drawn from all of ``docs``, whether ``labels`` has
    them or not.  Of either sort about ``most_rows`` are used at most, picked by a
    hash of their id, which bounds what is broadcast and what the driver fits.
    The words counted are those in ``least_texts`` toxic texts or more whose share
    among toxic texts exceeds that among all by ``least_z`` standard errors.  The
    class prior is the toxic share of the labels; nothing else is learnt from a
    0.  With no toxic row every text gets a score near 0.
    """
    known = (labels.select(F.col(f"`{id_column}`").alias("id"), (F.col(f"`{label}`") == 1).alias("toxic")).dropna()
             .groupBy("id").agg(F.bool_or("toxic").alias("toxic")))
    n_known, n_toxic = known.agg(F.count("*"), F.count_if("toxic")).first()
    if not n_toxic:
        return ToxicityModel({}, -10.0)
    prior = min(max(n_toxic / n_known, 1e-4), 0.9)

    def picked(of: int) -> Column:
        return F.coalesce(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(min(1.0, most_rows / max(of, 1)) * 1_000_003), F.lit(False))

    confirmed = known.where("toxic").where(picked(n_toxic)).select("id", F.lit(True).alias("toxic"))
    sample = (docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
              .join(F.broadcast(confirmed), "id", "left")
              .select("text", F.col("toxic").isNotNull().alias("toxic"), picked(docs.count()).alias("unlabelled"))
              .where("toxic OR unlabelled"))
    toxic, unlabelled = sample.agg(F.count_if("toxic"), F.count_if("unlabelled")).first()
    if not toxic:
        return ToxicityModel({}, -10.0)
    words = sample.select("toxic", "unlabelled", F.explode(_words(F.col("text"))).alias("word"))
    stats = words.groupBy("word").agg(F.count_if("toxic").alias("k"), F.count_if("unlabelled").alias("m")).where(F.col("k") >= least_texts)
    share = F.col("k") / F.lit(toxic)
    rate = F.greatest(F.col("m") / F.lit(max(unlabelled, 1)), share * prior)  # toxic texts alone make up the second
    telling = stats.where((share - rate) / F.sqrt(rate / F.lit(toxic)) >= least_z).select("word")
    chosen = sorted(r.word for r in telling.collect())
    number = sample.sparkSession.sparkContext.broadcast({w.encode(): i for i, w in enumerate(chosen)})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[number.value[w] for w in number.value.keys() & set(ascii_cut_words(t.lower().encode() if t else None))]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("unlabelled"), pa.array(found, pa.list_(pa.int32()))],
                                             ["toxic", "unlabelled", "words"])

    # each text of the sample becomes the numbers of its few telling words
    texts = sample.mapInArrow(find, "toxic boolean, unlabelled boolean, words array<int>").toArrow()
    lists = texts["words"].to_pylist()
    at = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    weights, bias = fit_nonnegative_pu(at, np.array([w for x in lists for w in x], int), np.array(texts["toxic"].to_pylist(), bool),
                                       np.array(texts["unlabelled"].to_pylist(), bool), len(chosen), prior)
    return ToxicityModel({w.encode(): float(x) for w, x in zip(chosen, weights)}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add each text's probability of being toxic as ``score``.

    Null and empty texts get the score of a text without telling words.  An
    input column of that name is replaced; rows are neither dropped nor merged.
    """
    kept = [c for c in docs.columns if c.lower() != score.lower()]
    schema = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in kept] + [T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, score])

    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(add, schema)
