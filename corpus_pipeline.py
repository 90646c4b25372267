"""From raw documents to training ids: filter, deduplicate, redact, mix, encode.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and returns the
documents that go on, in the same columns; the last returns the ids.  ``run`` writes every
step's result as Parquet in the shared folder and reads it back, so that no step repeats
the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import quality_rules, secret_forest, sentencepiece_fst, simhash_pivots, source_mixing
from basketry.llm.jobs import PIECE_MODEL, reviewed, tokenizer_file
from basketry.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    rows = docs.select(F.struct("*").alias("_row"), "text")
    return quality_rules.apply_rules(rows).filter("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_pivots.keep_one(docs, shingle=3, max_bits=2).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    clean = secret_forest.redact(docs, reviewed(spark, sf_dir))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return source_mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return sentencepiece_fst.encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality rules", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
