"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, with all their columns,
and its result is written before the next stage reads it, so that a lost executor
or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm import packing, pii, quality, simhash, suffix_dedup
from loom.llm.queries import BYTE_BPE, tokenizer_file
from loom.session import fresh_dir
from loom.sources.stages import save_stage


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text, and its length in ``n_chars``."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def _spare(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``docs`` has."""
    return _spare(docs, f"_{name}") if name.lower() in map(str.lower, docs.columns) else name


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = _spare(docs, "quality")
    return quality.judge(docs, into=verdict).where(f"{verdict}.kept").drop(verdict)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one row: that with the least id, and rows without
    an id come last. Rows that share an id are judged by their texts like all others."""
    work_dir = fresh_dir(spark, "simhash")
    # Row numbers hold only once they are written.
    row = _spare(docs, "row")
    rows = save_stage(docs.withColumn(row, F.monotonically_increasing_id()), f"{work_dir}/rows")
    groups = simhash.near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), work_dir,
                                           shingle_words=3, radius=2)
    first = (groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
             .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", row)).alias("least")))
    return rows.join(first.select(f"least.{row}"), row, "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes that an earlier document holds. Characters cut
    at the edge of a passage go with it; a text of nothing else stays as an empty one.
    Each row travels with its text, so rows may share an id or have none."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("_others")
    kept = suffix_dedup.remove_repeated_passages(
        docs.select("doc_id", "text", others, F.isnull("text").alias("_no_text")),
        fresh_dir(spark, "passages"), window=100, carry=["_others", "_no_text"], as_text=True)
    text = F.when(~F.col("_no_text"), F.col("kept"))
    return _with_text(kept.select("_others.*", text.alias("text")), F.col("text")).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with each piece of personal data replaced by its kind."""
    found = _spare(docs, "private")
    return _with_text(pii.redact_documents(docs, into=found), F.col(f"{found}.text")).drop(found)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_BPE), end_id=1)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``, each one saved."""
    docs, work_dir = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_stage(stage(spark, docs, sf_dir), f"{work_dir}/stage-{number}")
    return docs
