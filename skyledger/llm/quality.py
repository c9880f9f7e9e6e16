"""Line-first cleaning of web text.

Each line is judged alone for punctuation, navigation and boilerplate; lines
that fail go, and a document that loses too much of its text that way is
rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.expressions import let

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # reached by doubling runs of one word three times
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_REMOVED_SHARE = 0.5

#: Phrases that fill pages without saying anything about their subject.
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|we use cookies|enable javascript|javascript is (?:disabled|required)"
    r"|all rights reserved|subscribe to our newsletter|sign up for our newsletter|terms of (?:use|service)"
    r"|privacy policy|skip to (?:main )?content|click here to|share on (?:facebook|twitter)|lorem ipsum)\b"
)


def words_of(text: Column) -> Column:
    """The words of a text, cut at white space; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of eight words that the text has twice or more.

    Runs are compared by 64-bit hashes within one text.
    """
    def later(items: Column, n: int) -> Column:
        return F.slice(items, n + 1, F.greatest(F.size(items) - n, F.lit(0)))

    def paired(hashes: Column, n: int) -> Column:
        """Hashes of runs twice as long, from those of runs of ``n`` words."""
        return let(hashes, lambda h: F.zip_with(F.slice(h, 1, F.size(h) - n), later(h, n), lambda x, y: F.xxhash64(x, y)))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")))["n"]

    def repeats(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # equal runs stand side by side: take both of each such pair
        both = let(ordered, lambda r: F.zip_with(r, later(r, 1), lambda x, y: F.when(
            F.coalesce(x["h"] == y["h"], F.lit(False)), F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>"))))
        return covered(F.sort_array(F.array_distinct(F.flatten(both))))

    def count(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        for n in (1, 2, 4):
            hashes = paired(hashes, n)
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeats(h)).otherwise(F.lit(0)))

    return let(words, lambda w: F.when(F.size(w) > WINDOW, count(w)).otherwise(F.lit(0))).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, mostly marks or shouting, or has a fifth of its words in boilerplate phrases."""
    n_words = F.greatest(F.size(F.split(F.trim(line), SPACE)), F.lit(1))
    marks = _count(line, SYMBOLS)
    exclaimed = _count(line, "!")
    separators = _count(line, "|»›•·")
    navigation = (separators >= 2) & (separators * 8 >= n_words)
    punctuation = (marks * 4 > n_words) | ((exclaimed * 2 > n_words) & (exclaimed > 3))
    phrases = F.size(F.split(F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " "), " "))
    boilerplate = line.rlike(BOILERPLATE) & (phrases * 5 >= n_words)
    return (line.rlike("[»›•·!" + SYMBOLS + "]") & (navigation | punctuation)) | boilerplate


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add measures, a verdict and the cleaned text to the documents.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or too many of them in
    repeated runs), ``removed_share`` (of the characters in words, the share in
    lines that failed), ``kept`` and ``clean_text``.  A null text counts as
    empty, has no words and is not kept.  Input columns of these names are
    replaced; rows are neither dropped nor merged.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "removed_share", "kept", "clean_text"]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.split(body, "\n")
    solid = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = let(words_of(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"),
        repeated_words(w).alias("repeated")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    measured = docs.select(
        *kept, body.alias("_text"), words.alias("_words"), _count(body, SYMBOLS).cast("long").alias("n_symbols"),
        let(solid, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        F.filter(lines, line_fails).alias("_failed"))
    n, chars, repeated = F.col("_words.n"), F.col("_words.chars"), F.col("_words.repeated")
    removed = F.when(F.size("_failed") == 0, F.lit(0.0)).when(chars > 0, F.length(
        F.regexp_replace(F.array_join("_failed", ""), SPACE, "")) / chars).otherwise(F.lit(0.0))
    prose = F.when(F.size("_failed") == 0, F.col("_text")).otherwise(
        F.array_join(F.filter(F.split("_text", "\n"), lambda x: ~line_fails(x)), "\n"))
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    return measured.select(
        *kept, n.alias("n_words"), chars.alias("word_chars"), "n_symbols", "n_dup_lines",
        repeated.alias("n_repeat_words"), failed.alias("base_failed"), removed.alias("removed_share"),
        (~failed & (removed <= MAX_REMOVED_SHARE)).alias("kept"), prose.alias("clean_text"))
