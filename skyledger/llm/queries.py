"""The text operators applied to whole stored tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (decontaminate, importance, language, licenses, packing, quality, secrets, sharding, toxicity,
                           url_rules, warc, whitening)
from skyledger.llm import near_duplicates as groups
from skyledger.sources.tables import read_table

#: Sites by host and path; a site rule outranks every pattern rule.
SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SITE_PRIORITY = 9


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its address alone."""
    sites = [url_rules.UrlRule("||" + site, verdict, SITE_PRIORITY) for site, verdict in SITES.items()]
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, sites + list(url_rules.COMMON_RULES))
    site = F.when(F.col("priority") == SITE_PRIORITY, F.substring("pattern", 3, 1_000))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", "pattern")


def text_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of each kind."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = secrets.spans_text(F.col("strong"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"),
                        secrets.spans_text(F.sort_array(F.concat("strong", "linked"))).alias("spans"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether to keep it."""
    cleaned = quality.clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "removed_share")


def _fold(column: str, folds: int):
    """A stable fold of each row by its id, to hold some out from learning."""
    return F.crc32(F.col(column).cast("string")) % folds


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; every fifth is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold("doc_id", 5) != 0)
    model = toxicity.learn_toxicity(docs.where(_fold("doc_id", 5) != 0), labels)
    score = F.col("score")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), score, (score >= 0.5).cast("int").alias("predicted"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of each document; every fourth is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(_fold("doc_id", 4) != 2))
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    labelled = language.label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("lang_spans").alias("n_spans"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def license_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is most clearly under, and all others found in it."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    best = F.get("licenses", F.lit(0))
    names = F.array_distinct(F.transform("licenses", lambda x: x["license"]))
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"), F.size(names).alias("n_licenses"),
                        F.array_join(names, ",").alias("licenses"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives say of each page once all pages are written and read back."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType
    read = warc.read_archives(warc.write_archives(pages, warc.new_folder(spark)))
    return read.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast(kind))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of copies that each document belongs to."""
    return groups.group_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, packing.vocabulary_path()).withColumnRenamed("id", "doc_id")
    return packing.pack_pieces(pieces)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's coordinates along the 32 directions of greatest variance, scaled to equal variance.

    Embeddings are read in steps of 1/64, so that their sums are whole numbers and
    the squared distance from their mean, times the squared number of rows, is
    exact; it is null where it doesn't fit a long.
    """
    rows = read_table(spark, data_dir, "embeddings").where(whitening.is_complete(F.col("embedding")))
    steps = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("steps"))
    model = whitening.fit_whitening(steps, "steps")
    whitened = whitening.whiten(steps, "steps", model)
    n = F.lit(model.rows).cast("long")
    apart = F.zip_with("steps", F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<bigint>"),
                       lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*(F.lit(float(v) / model.total_variance) for v in model.variances)).cast("array<double>")
    return (whitened.select("vec_id", deviation.alias("deviation"), "whitened")  # once a row, not once a component
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(whitening.identity_error(whitened)).alias("identity_error")))


def target_like_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five percent of the documents, drawn by how much they read like the benchmark's texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.resample(docs, read_table(spark, data_dir, "benchmark").select("text")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Which shard each document goes to, so that a shard spans few languages, sources and lengths.

    Documents of equal text, language, source and length lie side by side.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    found = sharding.shard_by_curve(docs, ["lang", "source", "n_chars"], shards, ["text_crc32", "doc_id"])
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "curve")
