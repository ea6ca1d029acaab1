"""The corpus operators as jobs over a folder of tables.

Each job takes the session and the folder that holds ``<table>.parquet``, runs
an operator of this package with its production settings over the whole table
and returns plain columns: identifiers, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (decontamination, exact_dedup, language_id, language_model, lexical_search, packing, quality, repeats,
                       secret_scan, simhash, toxicity, url_filter, whitening)
from cairn.tables import read_table

HOST_RULES = [
    url_filter.HostRule("net", "/", "block"),
    url_filter.HostRule("example.net", "/en/", "allow"),
    url_filter.HostRule("example.com", "/de/", "block"),
    url_filter.HostRule("org", "/fr/", "allow"),
]


def byte_tokenizer(folder: str | None = None) -> packing.ByteTokenizer:
    """The byte-level vocabulary of 50,257 tokens in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return packing.ByteTokenizer(file.read(), {"<|endoftext|>": 50256})


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, and whether it should be rejected."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", "toxicity.*", (F.col("toxicity.grade") > 0).alias("toxic")))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts; the newest copy (largest id) of each stays."""
    return exact_dedup.group_equal_texts(read_table(spark, tables_dir, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), byte_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked within 4 bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "benchmark.n_words", "benchmark.n_hit",
                        F.size("benchmark.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("benchmark.item_ids", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated(F.col("benchmark")).alias("contaminated"))


def _fold(folds: int) -> Column:
    """The part of the documents that a row belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good text; a third of the labels is held out to measure it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels").filter(_fold(3) != 1))
    return (quality.score_quality(docs, model)
            .select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), F.col("quality").alias("score"),
                    (F.col("quality") >= 0.5).cast("int").alias("predicted")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page: by curated host rules, else by rules mined from labelled pages.

    A page's URL ends in the number of the document it shows. Pages of toxic or
    low-quality documents are the blocked examples.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = (read_table(spark, tables_dir, "labels").groupBy("doc_id")
              .agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked")))
    shown = F.regexp_extract(url_filter.url_path(F.col("url")), r"/([0-9]{1,18})(\.html)?/?$", 1)
    labelled = pages.select("url", shown.try_cast("long").alias("doc_id")).join(labels, "doc_id")
    judged = url_filter.judge_urls(pages, HOST_RULES, url_filter.mine_block_rules(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, their places, and how many look live."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda field, value: F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")
    named = F.filter("secrets", lambda s: s["kind"] != "key")
    return found.select(
        "doc_id", *(count("kind", k).alias(f"n_{k}") for k in secret_scan.PATTERNS),
        F.sha2(F.array_join(F.transform(named, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"),
        count("verdict", "live").alias("n_live"), count("verdict", "example").alias("n_example"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out to measure it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.filter(_fold(5) != 0))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), "language.score")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    rest = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along each of the 32 directions in which embeddings differ most."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, components=32)
    placed = whitening.whiten(vectors, model).select("vec_id", "whitening.deviation", F.posexplode("whitening.whitened"))
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    return placed.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                         F.col("deviation").try_cast("long").alias("deviation"), F.col("col").alias("whitened"),
                         F.get(explained, F.col("pos")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"), top=50)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a language model; a seventh of the documents is held out to measure it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, _fold(7) != 2)
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), *scored.columns[1:])
