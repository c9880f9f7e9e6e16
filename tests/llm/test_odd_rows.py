"""Every text operator on nulls, empty and repeated rows, empty tables and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger.llm import (decontaminate, language, licenses, near_duplicates, packing, quality, secrets, toxicity,
                           url_rules, warc)
from skyledger.session import fresh_path

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards brew a fine potion of herbs and rain water today."
COLUMNS = "doc_id bigint, text string, score string, kept string, items string, strong string, licenses string, n_words string"


def odd_documents(spark, rows=True):
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, PROSE), (4, PROSE), (5, "!!! ???"), (None, PROSE), (6, "word " * 30_000), (7, "é")]
    return spark.createDataFrame([(i, t, "a", "b", "c", "d", "e", "f") for i, t in texts] if rows else [], COLUMNS)


def pages(docs):
    return docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"), F.lit(1).alias("verdict"))


OPERATORS = {
    "url_rules": lambda s, d: url_rules.judge_urls(pages(d), list(url_rules.COMMON_RULES)),
    "quality": lambda s, d: quality.clean_lines(d),
    "secrets": lambda s, d: secrets.redact(secrets.find_secrets(d)),
    "decontaminate": lambda s, d: decontaminate.find_passages(d, d.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 4")),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, toxicity.learn_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic")))),
    "licenses": lambda s, d: licenses.find_licenses(d),
    "near_duplicates": lambda s, d: near_duplicates.group_copies(d),
    "language": lambda s, d: language.label_languages(d, language.learn_languages(
        s.createDataFrame([(PROSE, "en"), ("le chat est sur la table", "fr")], "text string, lang string"))),
    "warc": lambda s, d: warc.read_archives(warc.write_archives(pages(d), fresh_path(s, "warc"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back_once(spark, name):
    result = OPERATORS[name](spark, odd_documents(spark))
    assert len({c.lower() for c in result.columns}) == len(result.columns)
    ids = sorted((str(r[0]) for r in result.select(next(c for c in result.columns if c in ("doc_id", "page_id"))).collect()))
    assert ids == sorted(str(r.doc_id) for r in odd_documents(spark).select("doc_id").collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark, odd_documents(spark, rows=False)).count() == 0


@pytest.mark.parametrize("rows", [True, False])
def test_packing_odd_documents(spark, rows):
    path = packing.vocabulary_path(os.environ["TOKENIZER_DIR"])
    packed = packing.pack_pieces(packing.token_pieces(odd_documents(spark, rows), path)).collect()
    assert len({(p.sequence_id, p.offset) for p in packed}) == len(packed)
    assert sum(p.piece == 0 for p in packed) == (9 if rows else 0)
    assert all(p.length == 1 for p in packed if p.id in (1, 2))


def test_defined_results_of_odd_texts(spark):
    docs = odd_documents(spark)
    classes = {(r.doc_id, r.class_id, r.class_size) for r in near_duplicates.group_copies(docs).collect()}
    assert {(1, 1, 1), (2, 2, 1), (4, 4, 3), (None, 4, 3)} <= classes
    languages = {r.doc_id: (r.lang_pred, r.score) for r in OPERATORS["language"](spark, docs).collect()}
    assert languages[1] == languages[2] == languages[5] == ("und", 0.0) and languages[4] == ("en", 1.0)
    hits = {r.doc_id: (r.n_hit, r["items"]) for r in OPERATORS["decontaminate"](spark, docs).collect()}
    assert hits[4] == (22, ["4"]) and hits[1] == hits[2] == hits[6] == (0, [])


def test_languages_without_anything_learnt(spark):
    texts = spark.createDataFrame([(1, PROSE, None), (2, None, "en")], "id int, text string, lang string")
    for labelled in (texts, texts.limit(0)):
        found = language.label_languages(texts, language.learn_languages(labelled)).collect()
        assert [(r.id, r.lang_pred, r.score, r.lang_spans) for r in found] == [(1, "und", 0.0, []), (2, "und", 0.0, [])]


def test_letters_and_their_marks(spark):
    model = language.learn_languages(spark.createDataFrame([("हिन्दी में लिखा", "hi"), ("the cat", "en")], "text string, lang string"))
    rows = spark.createDataFrame([("½ ² Ⅷ 12",), ("हिन्दी",)], "text string")
    assert [(r.lang_pred, r.score) for r in language.label_languages(rows, model).collect()] == [("und", 0.0), ("hi", 1.0)]
    assert language.WORD.findall("हिन्दी में") == ["हिन्दी", "में"]


def test_page_ids_with_line_breaks(spark):
    ids = ["a\r\nb: c", "50%25", "é ü", None]
    rows = spark.createDataFrame([(i, "u", "same") for i in ids], "page_id string, url string, html string")
    found = warc.read_archives(warc.write_archives(rows, fresh_path(spark, "warc"))).collect()
    assert {(r.page_id, r.refers_to) for r in found} == {(i, None if i == "é ü" else "é ü") for i in ids}
