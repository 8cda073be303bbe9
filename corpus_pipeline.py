"""Turn raw documents into token ids for a training run: filter, deduplicate, mix and encode.

Each stage consumes the output of the previous one. Its result is materialized as Parquet in the shared folder and
read back, so losing an executor only reruns tasks of the current stage. The two classifiers are trained on the
labelled tables in the data folder. Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.bpe import encode_and_decode
from offblock.llm.language_id import fit_language_model, identify_languages
from offblock.llm.lsh_forest import drop_near_duplicates
from offblock.llm.mixing import mix_sources
from offblock.llm.queries import TOXICITY_THRESHOLD, load_multilingual_ranks, read_table
from offblock.llm.toxicity import fit_toxicity_model, score_toxicity
from offblock.session import build_session
from offblock.sources.scratch import delete_materialized, temporary_steps

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to keep a text that is half in one known language and half in another.
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including null or empty texts and duplicate rows."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return _select_document_columns(
        score_toxicity(_select_document_columns(docs), model).filter(
            F.col("score") < TOXICITY_THRESHOLD
        )
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose dominant language is known, leaving ``lang`` unchanged. Drop texts with no letters."""
    model = fit_language_model(read_table(spark, sf_dir, "documents"))
    return _select_document_columns(
        identify_languages(_select_document_columns(docs), model).filter(
            F.col("score") >= MIN_LANGUAGE_SCORE
        )
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Rows with a null id or text are kept."""
    return drop_near_duplicates(_select_document_columns(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones. Null counts as its own source."""
    return _select_document_columns(mix_sources(_select_document_columns(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``, treating null as empty; ``round_trip`` is true if decoding restores it."""
    return encode_and_decode(
        _select_document_columns(docs), load_multilingual_ranks()
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.expr("decoded = binary(nvl(text, ''))").alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's documents, deleting each intermediate result once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        with temporary_steps(spark) as materialize_result:
            docs = materialize_result(stage(spark, docs, sf_dir))
        delete_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select the document columns that stages read and return, dropping any others."""
    return docs.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
