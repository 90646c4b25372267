"""The operators applied to the tables of a data folder: functions of (spark, data_dir).

Tokenizer files are read from ``tokenizers``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    embedding_blocks,
    merge_queue,
    personal_data,
    quality_rules,
    repair_tokens,
    reviewed_findings,
    secret_forest,
    sentencepiece_fst,
    simhash_pivots,
    source_mixing,
    toxicity,
)
from basketry.session import run_dir

WORD_TOKENIZER, PIECE_MODEL, END_ID = "word_bpe_49k.json", "piece_bpe_32k.model", 2


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compressed_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as grammar-compressed token ids and list what the files hold."""
    path = run_dir(spark, "token_files")
    definition = tokenizer_file(WORD_TOKENIZER, tokenizers).decode()
    repair_tokens.write_token_files(_table(spark, data_dir, "documents"), definition, path, END_ID)
    return repair_tokens.read_documents(spark, path)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each base kind of personal data per document, and all spans found."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k.name).alias(f"n_{k.name}") for k in personal_data.BASE_KINDS],
        F.sha2(personal_data.listed(F.col("base_spans")), 256).alias("base_sha256"),
        personal_data.listed(F.concat("base_spans", "more_spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and its group of near duplicates."""
    return simhash_pivots.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def sentence_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of each document, checked by decoding them."""
    model = tokenizer_file(PIECE_MODEL, tokenizers)
    return sentencepiece_fst.encode_documents(_table(spark, data_dir, "documents"), model)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix of all sources by weight takes."""
    taken = source_mixing.taken_words(_table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "passes")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    judged = quality_rules.apply_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document from a model trained on the labelled ones."""
    return toxicity.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings with their reviewers' latest verdict and the forest's features."""
    found, reviews = (_table(spark, data_dir, name) for name in ("secret_findings", "secret_reviews"))
    return reviewed_findings.measured(found, reviewed_findings.latest_labels(reviews)).drop("words")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible secrets in all documents with the verdict of a forest that learnt from reviews."""
    return secret_forest.scan(_table(spark, data_dir, "documents"), reviewed(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embedding_blocks.near_duplicates(_table(spark, data_dir, "embeddings"), cosine=0.95)


def merged_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text that they decode to."""
    definition = tokenizer_file(WORD_TOKENIZER, tokenizers).decode()
    encoded = merge_queue.encode_documents(_table(spark, data_dir, "documents"), definition)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def labelled_secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest verdict on each found value and its chance to be a live secret."""
    found, reviews = (_table(spark, data_dir, name) for name in ("secret_findings", "secret_reviews"))
    return reviewed_findings.score_findings(found, reviews)
