"""Queries that run each corpus operator with its default settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.bpe import encode_and_decode, read_ranks
from offblock.llm.hamming_search import nearest_codes, sign_codes
from offblock.llm.language_id import fit_language_model, identify_languages
from offblock.llm.lsh_forest import cluster_similar_documents
from offblock.llm.mixing import mix_sources, word_count
from offblock.llm.nearest_neighbours import nearest_neighbours
from offblock.llm.stupid_backoff import backoff_scores
from offblock.llm.toxicity import fit_toxicity_model, score_toxicity
from offblock.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from offblock.llm.warc import read_pages, write_archive
from offblock.sources.inputs import input_path
from offblock.sources.scratch import materialize, new_scratch_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5

# Domain and path rules that allow or block a URL regardless of the keywords it contains.
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return read_ranks(tokenizer_dir, RANK_FILE)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for five approximate cosine neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = fit_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model built from all other documents."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the site rules, falling back to keyword matching."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all sign codes for the ten exact Hamming neighbours of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_codes(
        sign_codes(embeddings), sign_codes(embeddings.filter("vec_id % 20 = 0")), k=10
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture with rebalanced sources and a token budget equal to the corpus size."""
    token_counts = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(materialize(token_counts), tokens=F.col("n_tokens"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), load_multilingual_ranks()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page and read it back via the capture index; return its payload size, digest and record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_scratch_folder(spark, "archive")
    write_archive(pages, archive_dir)
    return read_pages(pages, archive_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
