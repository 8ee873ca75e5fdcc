"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playa.llm.decontamination import find_benchmark_items
from playa.llm.language import identify_language, learn_profiles
from playa.llm.line_dedup import drop_repeated_lines
from playa.llm.minhash import Similarity
from playa.llm.mixing import Mixture, mix
from playa.llm.near_duplicates import near_duplicate_groups
from playa.llm.quality import evaluate_quality
from playa.sources.raw import read_raw

# Curated sources by domain. All other sources default to "web".
CURATED_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "books": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
TRAINING_MIXTURE = Mixture(
    weights={
        "domain": {"web": 45, "reference": 20, "books": 15, "news": 20},
        "lang": {"en": 50, "de": 18, "fr": 17, "es": 15},
    }
)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with its edit distance and position."""
    return find_benchmark_items(
        read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of its remaining text."""
    cleaned = drop_repeated_lines(
        read_raw(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% of the corpus and holding out the rest to measure accuracy."""
    docs = read_raw(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(
        docs.select("doc_id", "text"), learn_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates by pairs of words, and whether it is the one that stays."""
    return near_duplicate_groups(
        read_raw(spark, data_dir, "documents"), Similarity(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the base and outlier checks."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = evaluate_quality(read_raw(spark, data_dir, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target domain and language weights, using its total token count as the budget."""
    return mix_for_training(read_raw(spark, data_dir, "documents"))


def mix_for_training(docs: DataFrame) -> DataFrame:
    return mix(docs.withColumn("domain", _domain_of(F.col("source"))), TRAINING_MIXTURE)


def _domain_of(source: Column) -> Column:
    return F.coalesce(
        *(
            F.when(source.isin(*names), domain)
            for domain, names in CURATED_SOURCES.items()
        ),
        F.lit("web")
    )
