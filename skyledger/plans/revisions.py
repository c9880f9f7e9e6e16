"""What the weather service changed when a day was fetched again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import documents
from skyledger.plans.weather import HOUR_FIELDS

DAY = ["location_id", "request_date"]
VALUES = [(name, kind) for name, _, kind in HOUR_FIELDS if name != "time"]


def _refetched(docs: DataFrame) -> DataFrame:
    """Ids of accepted documents whose day was fetched more than once, each with the one before and the one after it."""
    fetched = documents.with_history_checks(docs).where(F.col("accepted") & F.col("location_id").isNotNull())
    order = Window.partitionBy(*DAY).orderBy("fetched_at", "doc_id")
    return (fetched.select("doc_id", F.lag("doc_id").over(order).alias("_before"), F.lead("doc_id").over(order).alias("_after"))
            .where("_before IS NOT NULL OR _after IS NOT NULL"))


def _change(name: str, kind: str) -> Column:
    """A value before and after, as number or as text."""
    def typed(side: str, as_text: bool) -> Column:
        value = F.col(f"_{side}.{name}") if as_text == (kind == "string") else F.lit(None)
        return value.cast("string" if as_text else "double").alias(f"{side}_{'text' if as_text else 'number'}")

    return F.struct(F.lit(name).alias("column_name"), typed("old", False), typed("new", False), typed("old", True), typed("new", True))


def history_revisions(docs: DataFrame) -> DataFrame:
    """One row per hourly value in which a fetched day differs from the fetch just before it.

    Fetches of a location's day are ordered by ``fetched_at``, then ``doc_id``.
    Of an hour that occurs twice in a document the last counts; one that only
    one of the two documents has is all NULL in the other.  NULL equals NULL.
    Only days fetched more than once are read in full.
    """
    again = documents.with_history_checks(docs.join(_refetched(docs), "doc_id"))
    hours = documents.explode_history(again, ["doc_id", *DAY, "_before", "_after"], position="_place").where("time IS NOT NULL")
    last = hours.groupBy("doc_id", *DAY, "_before", "_after", "time").agg(
        F.max_by(F.struct(*(name for name, _ in VALUES)), "_place").alias("_values"))
    # each hour is the new side of its own fetch and the old side of the next one
    sides = F.array(F.struct(F.col("doc_id").alias("later"), F.col("_before").alias("earlier"), F.lit(True).alias("new")),
                    F.struct(F.col("_after").alias("later"), F.col("doc_id").alias("earlier"), F.lit(False).alias("new")))
    paired = (last.select(*DAY, "time", "_values", F.explode(sides).alias("_side"))
              .where("_side.later IS NOT NULL AND _side.earlier IS NOT NULL")
              .groupBy(*DAY, F.col("_side.later").alias("doc_id"), F.col("_side.earlier").alias("previous_doc_id"), "time")
              .agg(F.first(F.when(~F.col("_side.new"), F.col("_values")), ignorenulls=True).alias("_old"),
                   F.first(F.when(F.col("_side.new"), F.col("_values")), ignorenulls=True).alias("_new")))
    changed = F.filter(F.array(*(_change(*value) for value in VALUES)), lambda c: ~(
        c["old_number"].eqNullSafe(c["new_number"]) & c["old_text"].eqNullSafe(c["new_text"])))
    return paired.select(*DAY, "doc_id", "previous_doc_id", "time", F.inline(changed))
