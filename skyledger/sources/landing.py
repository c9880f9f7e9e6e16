"""Asking a service for many things, with retries, so that a stop costs little.

Every answer is stored before anyone reads it, in slices of bounded size, and a
second log says which ones were good.  Starting again over the same folder asks
only for what has no good answer yet and may still be asked for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import fresh_name, fresh_path
from skyledger.sources.tables import read_or_empty

Table = Callable[[DataFrame], DataFrame]

#: Writes for one try of all requests at most: each costs a pass of its own, so a larger round gets larger slices, not more.
MOST_SLICES = 8


def _logs(wanted: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    spark = wanted.sparkSession
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields)
    answers = read_or_empty(spark, f"{folder}/answers", f"{keys}, call int, fetched_at timestamp, status int, body string, slice string")
    return answers, read_or_empty(spark, f"{folder}/outcomes", f"{keys}, call int, accepted boolean, reason string")


def land_answers(wanted: DataFrame, ask: Table, judge: Table, folder: str, tries: int = 2, at_once: int = 10_000) -> DataFrame:
    """Ask for each row of ``wanted`` until an answer is good or ``tries`` calls were made.

    ``ask`` gets the rows due with the number of the ``call`` and adds ``status``,
    ``body`` and ``fetched_at``; ``judge`` adds ``accepted`` and ``reason`` to such
    answers.  About ``at_once`` answers are stored by one write, or an eighth of
    those due if that is more; that much a stop may lose.  The columns of
    ``wanted`` are the request: rows are distinct and hold no NULL.  Returns the
    last answer to each request, with ``calls``.
    """
    names, spark = wanted.columns, wanted.sparkSession

    def judge_landed(answers: DataFrame) -> None:
        judge(answers).select(*names, "call", "accepted", "reason").write.mode("append").parquet(f"{folder}/outcomes")

    answers, outcomes = _logs(wanted, folder)
    judge_landed(answers.join(outcomes, [*names, "call"], "left_anti"))  # of a run that stopped in between
    for _ in range(tries):
        past = _logs(wanted, folder)[1].groupBy(*names).agg(F.max("call").alias("_calls"), F.bool_or("accepted").alias("_good"))
        found = fresh_path(spark, "due")
        (wanted.join(past, names, "left").where(~F.coalesce("_good", F.lit(False)) & (F.coalesce("_calls", F.lit(0)) < tries))
         .select(*names, (F.coalesce("_calls", F.lit(0)) + 1).alias("call")).write.parquet(found))
        due = spark.read.parquet(found)
        slices = min(-(-due.count() // at_once), MOST_SLICES)
        if not slices:
            break
        labels = [fresh_name("slice") for _ in range(slices)]
        for i, label in enumerate(labels):
            part = due.where(F.pmod(F.xxhash64(*names), F.lit(slices)) == i)
            (ask(part).select(*names, "call", "fetched_at", F.col("status").cast("int"), "body", F.lit(label).alias("slice"))
             .write.mode("append").parquet(f"{folder}/answers"))
        judge_landed(_logs(wanted, folder)[0].where(F.col("slice").isin(labels)))
    return last_answers(wanted, folder)


def last_answers(wanted: DataFrame, folder: str) -> DataFrame:
    """The last answer stored for each request of ``wanted``, with the number of ``calls``, ``accepted`` and ``reason``."""
    names = wanted.columns
    answers, outcomes = _logs(wanted, folder)
    last = (outcomes.join(wanted, names, "left_semi").groupBy(*names)
            .agg(F.max_by(F.struct("call", "accepted", "reason"), "call").alias("_last")))
    # joined by the request alone, so that a later join by it needn't move the answers again
    return (answers.join(last, names).where(F.col("call") == F.col("_last.call"))
            .select(*names, F.col("call").alias("calls"), "fetched_at", "status", "body", "_last.accepted", "_last.reason"))
