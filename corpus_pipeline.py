"""From raw documents to packed training sequences.

Toxic documents go first, then exact and near copies, then documents that hold
benchmark text; what is left is packed. Every stage reads the documents that the
stage before it kept and, except for the last, returns them with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import free_name, saved
from cairn.llm.decontamination import find_benchmark_text, is_contaminated
from cairn.llm.exact_dedup import keep_one_of_equal_texts
from cairn.llm.jobs import byte_tokenizer
from cairn.llm.packing import pack
from cairn.llm.simhash import near_duplicate_groups
from cairn.llm.toxicity import fit_severity, score_toxicity
from cairn.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most likely toxicity grade is 0."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    column = free_name(docs, "toxicity")
    return score_toxicity(docs, model, column).filter(F.col(column)["grade"] == 0).drop(column)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return keep_one_of_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Documents without an id are kept. Rows that share an id stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle=4, radius=4)
    dropped = saved(groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
                    .filter("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which fewer than one in twenty words is benchmark text."""
    column = free_name(docs, "benchmark")
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"), column=column)
    return found.filter(~is_contaminated(F.col(column))).drop(column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens, with their token ids."""
    return pack(docs, byte_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
