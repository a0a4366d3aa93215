"""From raw documents to the token ids of a deduplicated, balanced training mix.

Each stage takes the session, the previous stage's output and the data directory. Every stage except the last returns
document rows with the input schema. All stages process very long texts without truncation and return an empty
DataFrame for empty input. Duplicate rows are kept or dropped together, except in exact dedup, which keeps one of them.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession

from tardiline.llm.byte_bpe import ByteBpe
from tardiline.llm.corpus import read_corpus_table, get_tokenizer_path
from tardiline.llm.exact_dedup import drop_exact_duplicates
from tardiline.llm.language_id import filter_by_language_score, build_reference_texts
from tardiline.llm.mixing import apply_mix, round_robin_weights, plan_mix
from tardiline.llm.near_dedup import drop_near_duplicates
from tardiline.llm.queries import BYTE_VOCABULARY, SOURCE_WEIGHTS
from tardiline.operators.scratch import materialize
from tardiline.session import build_session

# Running five stages back to back grows the executor heaps to their peak, so limit Python worker memory usage.
_WORD_CACHE_BYTES = 12 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no language labelled in `lang`: null text, no letters or a different script.

    If no document is labelled, languages cannot be identified, so warn and keep every document containing a letter.
    """
    _configure_arrow_batch_size(spark)
    if references := build_reference_texts(docs):
        return filter_by_language_score(docs, references)
    warnings.warn(
        "no text has a label in lang, so only texts without letters are dropped",
        stacklevel=2,
    )
    return docs.filter(docs["text"].rlike(r"\p{L}"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap) and all texts without words."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) so word counts match the source weights. Null counts as its own source."""
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, treating null text as empty.

    Returns `doc_id`, `ids`, `n_tokens` and the SHA-256 digest of the decoded ids.
    """
    _configure_arrow_batch_size(spark)
    encoded = ByteBpe(
        spark, get_tokenizer_path(BYTE_VOCABULARY), _WORD_CACHE_BYTES
    ).encode(docs, and_decode=True)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MiB for the rest of the session, unless a limit is already configured."""
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.folder).write.parquet(options.output)
