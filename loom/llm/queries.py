"""Named corpus queries: each reads a folder of tables and applies one operator to all of a table.

Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm import (knn_join, licenses, packing, pii, piece_encoding, quality, ranked_search,
                      simhash, substring_dedup, suffix_dedup, token_files, warc)
from loom.session import fresh_dir
from loom.sources.stages import save_stage

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and read every record back through the index."""
    out = fresh_dir(spark, "archive")
    index = save_stage(warc.write_archive(_read(spark, data_dir, "pages"), f"{out}/warc"), f"{out}/index")
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over three-word shingles."""
    groups = simhash.near_duplicate_groups(_read(spark, data_dir, "documents"), fresh_dir(spark, "simhash"),
                                           shingle_words=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_read(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE), end_id=1)
    return pieces.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that earlier text holds."""
    kept = suffix_dedup.remove_repeated_passages(_read(spark, data_dir, "documents"),
                                                 fresh_dir(spark, "passages"), window=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    judged = quality.judge(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.redact_documents(_read(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("private.spans")
    base = F.filter(spans, lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(base), 256).alias("base_sha256"),
                        pii.spans_text(spans).alias("spans"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read every document back from them."""
    manifest = token_files.write_token_files(_read(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE),
                                             end_id=2, out_dir=fresh_dir(spark, "token-ids"))
    return token_files.read_documents(manifest, with_ids=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every vector whose id is divisible by 50."""
    vectors = knn_join.integer_vectors(_read(spark, data_dir, "embeddings"))
    return knn_join.top_k_join(vectors, F.col("vec_id") % 50 == 0, fresh_dir(spark, "nearest"), k=5)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into pieces with an end id, and decode it again."""
    encoded = piece_encoding.encode_pieces(_read(spark, data_dir, "documents"), tokenizer_file(PIECE_BPE), end_id=2)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words that repeat 20 words of earlier text."""
    kept = substring_dedup.remove_repeated_windows(_read(spark, data_dir, "documents"),
                                                   fresh_dir(spark, "windows"), window_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), k=50)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document. ``score`` is the greatest share of a
    known notice that a block of the text holds, or 0 if none holds enough."""
    found = licenses.scan_licenses(_read(spark, data_dir, "documents"), fresh_dir(spark, "licenses"))
    starts = F.col("places.start")
    base, added = F.col("places.label"), F.coalesce("notices.label", F.array().cast("array<string>"))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        listed(base).alias("base_labels"), listed(F.concat(base, added)).alias("labels"),
                        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"))
