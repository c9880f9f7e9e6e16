"""The corpus pipeline on small stored tables with odd rows."""

import pytest

import corpus_pipeline
from skyledger.session import fresh_path

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, _row string, strong string, linked string, place string, doc string"
ITEM = "which planet has the longest day of all the planets that circle our sun"


def prose(seed, n=60):
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 9973}" for i in range(n))


def stored(spark, documents):
    folder = fresh_path(spark, "corpus")
    rows = [(i, t, "en", "web", len(t or ""), *"abcdef") for i, t in documents]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(100 <= i < 140)) for i, _ in documents if i is not None]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", ITEM), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stages(spark, folder):
    """The rows that each stage keeps, by its name."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = fresh_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.collect()
    return kept


def test_each_stage_decides_on_what_the_one_before_it_kept(spark):
    near = prose(1).split()
    # the credential is made up for this test
    secret = prose(4) + " password = hunter2hunter2hunter2"
    documents = [(1, prose(1)), (2, prose(1)), (3, " ".join([*near[:-1], "end"])), (4, secret), (5, f"{prose(5)} {ITEM} {prose(6)}"),
                 (6, None), (6, None), (7, ""), (7, ""), (None, prose(8)), (9, prose(9, 30_000))]
    documents += [(i, f"{prose(i)} vile scum filth") for i in range(100, 140)] + [(i, prose(i)) for i in range(200, 360)]
    kept = stages(spark, stored(spark, documents))
    assert all({*range(200, 360)} <= {r.doc_id for r in rows} for rows in kept.values())
    ids = {name: sorted(r.doc_id or 0 for r in rows if (r.doc_id or 0) < 200) for name, rows in kept.items()}
    assert ids["toxicity"] == [0, 1, 2, 3, 4, 5, 6, 6, 7, 7, 9]
    copies = ids["near duplicates"]
    assert len({1, 2, 3} & set(copies)) == 1 and copies[-6:] == [4, 5, 6, 6, 7, 9]
    assert ids["benchmark passages"] == [i for i in copies if i != 5]
    assert ids["secrets"] == ids["benchmark passages"]
    cleaned = next(r for r in kept["secrets"] if r.doc_id == 4)
    assert cleaned.text == prose(4) + " password = [secret]" and cleaned.n_chars == len(cleaned.text)
    for name in ("toxicity", "near duplicates", "benchmark passages", "secrets"):
        assert all(tuple(r)[5:] == tuple("abcdef") for r in kept[name])  # columns of the documents' own, whatever their names
    assert {r.doc_id for r in kept["packing"]} == {r.doc_id for r in kept["secrets"]}


@pytest.mark.parametrize("documents", [[], [(None, None)]])
def test_tables_without_texts(spark, documents):
    assert corpus_pipeline.run(spark, stored(spark, documents)).count() == len(documents)
