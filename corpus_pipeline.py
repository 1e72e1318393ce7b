"""Prepare a document corpus for training: clean, deduplicate, decontaminate, encode.

STAGES lists the steps in order. Each takes the session, the documents that the
step before it left, and the folder of corpus tables, and returns the documents
that go on; the last returns them with their token ids. ``run`` applies all of
them to the documents table and saves every step in the shared folder, so a lost
executor costs only its running tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import decontamination, quality, repeats, simhash, wordpieces
from lendlake.llm.common import read_table, saved
from lendlake.llm.queries import tokenizer_path


def _with_text(docs: DataFrame, row: Column, text: Column) -> Column:
    """The documents in struct ``row`` with a new text, and its length if they carry one."""
    row = row.withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return row


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failed lines, and documents that the quality rules reject."""
    judged = quality.quality_rules(docs.select(F.struct("*").alias("row"), "text")).where("quality.kept")
    return judged.select(_with_text(docs, F.col("row"), F.col("quality.clean_text")).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Different texts under that id are told apart by their hash, and of fully
    repeated rows one stays. A null id is larger than any other.
    """
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    key = [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("key_id"), "text_hash"]
    first = (
        groups.where("doc_id <=> component_id").groupBy("component_root")
        .agg(F.first("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash")).select(*key)
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")).select("row", *key)
    kept = rows.join(saved(first, "kept-documents"), ["key_id", "text_hash"], "left_semi")
    return kept.dropDuplicates(["key_id", "text_hash"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; documents left without text go.

    A character that a cut goes through is dropped. A null text is empty, so its document goes too.
    """
    found = repeats.remove_repeats(docs, match=100, as_text=True)
    rows = found.select(_with_text(docs, F.col("rest"), F.col("kept")).alias("row")).select("row.*")
    return rows.where(F.trim("text") != "").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every document that holds a benchmark passage.

    Other texts under the same id, or without one, stay.
    """
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"), by_text=True)
    found = saved(leaks.select("doc_id", "text_hash").distinct(), "leaked-documents")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids and the text decoded from them."""
    return wordpieces.encode_texts(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
