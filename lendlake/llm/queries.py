"""The text operators over a folder of corpus tables, one function per job.

Each takes the session and the folder that holds ``documents.parquet``,
``conversations.parquet``, ``pages.parquet`` and ``benchmark.parquet``, works on
the whole table and returns one row per document, conversation or page.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    chat, decontamination, language, licenses, negatives, phrases, quality, repeats, simhash, tokencount, warc, whitening,
    wordpieces,
)
from lendlake.llm.common import packed, read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in ``tokenizer_dir``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Token count, and SHA-256 of the ids as little-endian 32-bit integers and of the decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            lists, (text, ends) = batch.column("ids"), packed(batch.column("decoded"))
            ids, at = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(at), pa.int64()),
                pa.array([digest(ids[i:j]) for i, j in zip(at[:-1], at[1:])], pa.string()),
                pa.array([digest(text[i:j]) for i, j in zip(ends[:-1], ends[1:])], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encoded.select("doc_id", "ids", "decoded").mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_percent")
    return quality.quality_rules(docs).select("doc_id", *(F.col("quality")[f].alias(f) for f in fields))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, taken from turns read back out of it."""
    turns = chat.parse_conversations(chat.format_conversations(conversations))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = chat.loss_text(F.col("turns"))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(listed).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        _sha256(loss).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 100-byte strings that occur earlier takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(docs, match=100).select(
        F.col("rest.doc_id").alias("doc_id"),
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoding_digests(wordpieces.encode_texts(docs, tokenizer_path(tokenizer_dir)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, exactly or reworded."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of three fixed phrases."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    places, finds = F.col("license.places"), F.col("license.finds")
    words = F.transform(places, lambda p: p["word"])
    base = F.transform(places, lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    surest = F.array_max(F.concat(F.array(F.lit(0.0)), F.transform(finds, lambda f: f["confidence"])))
    return licenses.scan_licenses(docs).select(
        "doc_id",
        F.col("license.n_words").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform(finds, lambda f: f["label"]))).alias("labels"),
        F.greatest(surest, F.when(F.size(places) > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokencount.count_tokens(docs, tokenizer_path(tokenizer_dir)).select("doc_id", "n_words", "n_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is kept out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = language.train(docs.where(fold != 2))
    return language.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "trusted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives written for it."""
    index = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_records(index).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row per component."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fit = whitening.fit_whitening(vectors, components=32, steps=64, offset=1_000_000)
    explained = F.array(*(F.lit(float(value / fit.variance)) for value in fit.values)).cast("array<double>")
    rows = whitening.whiten(vectors, fit).select("row.vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained[F.col("pos")].alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh label is shifted, as a mislabelled row would be."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 20-word sequences that occur earlier takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return phrases.remove_phrases(docs, match=20).select(
        F.col("rest.doc_id").alias("doc_id"), "n_words", removed.alias("n_removed"), _sha256(F.col("kept")).alias("kept_sha256")
    )
