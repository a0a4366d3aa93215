"""Queries that run each corpus operator with production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.llm.byte_bpe import ByteBpe
from tardiline.llm.collocations import mine_collocations
from tardiline.llm.corpus import is_held_out, read_corpus_table, get_tokenizer_path
from tardiline.llm.decontamination import Benchmark, find_contamination
from tardiline.llm.exact_dedup import find_exact_duplicates
from tardiline.llm.language_id import identify_languages, build_reference_texts
from tardiline.llm.licenses import scan_licenses
from tardiline.llm.lm_scoring import train_language_model
from tardiline.llm.mixing import round_robin_weights, plan_mix
from tardiline.llm.near_dedup import SimilaritySettings, find_near_duplicates
from tardiline.llm.neighbours import build_index, search_index
from tardiline.llm.page_text import extract_main_text
from tardiline.llm.periodic_runs import find_periodic_runs, most_repeated_run
from tardiline.llm.token_files import read_token_files, write_token_files
from tardiline.operators.scratch import create_scratch_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset, token count and checksum."""
    output_dir = create_scratch_dir(spark, "token-files")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents,
        output_dir,
        get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the document retained from that group."""
    return (
        find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
        .decisions()
        .drop("file", "position")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix with round-robin source weights 1, 2, 3."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, build_reference_texts(documents.filter(~is_held_out(3)))
    )
    return predictions.select(
        "doc_id", is_held_out(3).alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    codec = ByteBpe(spark, get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return codec.encode(
        read_corpus_table(spark, data_dir, "documents"), and_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a language model and a unigram baseline trained on 80% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(
        documents.filter(~is_held_out(5)),
        get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
    )
    scores = model.score(documents)
    return scores.select(
        "doc_id", is_held_out(5).alias("held_out"), *scores.columns[1:]
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilaritySettings(words=4)
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, among those occurring at least 30 times."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, Benchmark(items)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    lines = F.transform(
        "runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    )
    with_runs = find_periodic_runs(documents).withColumn(
        "strongest", most_repeated_run(F.col("runs"))
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(f"strongest.{name}" for name in ("start", "length", "period")),
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.array_append(lines, ""), "\n"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
