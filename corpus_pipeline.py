"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of column names. Texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playa.llm.decontamination import drop_contaminated_docs
from playa.llm.language import (
    CHANCE_SCORE,
    filter_known_languages,
    learn_min_score,
    learn_profiles,
)
from playa.llm.line_dedup import drop_repeated_lines
from playa.llm.minhash import Similarity
from playa.llm.near_duplicates import drop_near_duplicates
from playa.llm.queries import mix_for_training
from playa.llm.texts import WORD
from playa.operators.columns import quoted
from playa.scratch import materialize, own_scratch
from playa.sources.raw import read_raw


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on labelled documents, drop documents that match none, and fill in missing labels.

    The score threshold comes from labelled texts of similar length. If a document's label matches the prediction,
    it only needs to score above chance, because repetitive text scores low even in its own language.
    Null, empty and letterless texts are dropped. Duplicate rows and nulls in other columns are preserved.
    """
    profiles = learn_profiles(docs)
    label_matches = F.col("others.lang").cast("string") == F.col("lang_pred")
    min_score = F.when(label_matches, CHANCE_SCORE).otherwise(
        learn_min_score(docs, profiles)
    )
    identified_docs = filter_known_languages(
        _pack_extra_columns(docs), profiles, min_score
    )
    return _unpack_extra_columns(
        identified_docs, docs, lang=F.coalesce("others.lang", "lang_pred")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents, and drop documents that lose all their words as a result.

    Rows with the same id count once, rows with a null id keep all their lines, and null text becomes an empty string.
    """
    cleaned = drop_repeated_lines(_pack_extra_columns(docs))
    remaining = cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(WORD))
    return _unpack_extra_columns(remaining, docs, n_chars=F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by five-word shingle similarity, keeping the smallest id in each cluster.

    One row is kept per id. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain all or part of a benchmark item, verbatim or lightly edited.

    Matching uses only each row's text. Rows with null or empty text are kept.
    """
    return drop_contaminated_docs(docs, read_raw(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning one row for each time a document is sampled.

    Rows with a null id or no words are never sampled, and a null language or source is treated as ``unknown``. The
    added columns (``domain``, ``epoch``, ``draw``, ``n_tokens``, ``tokens_taken``) overwrite any with the same name.
    """
    return mix_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output in shared scratch storage until the next stage completes."""
    docs = read_raw(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        with own_scratch(spark) as stage_scratch:
            docs = materialize(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = stage_scratch
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack the non-text columns into a struct so that columns added by an operator cannot overwrite them."""
    extra_columns = [quoted(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*extra_columns).alias("others"))


def _unpack_extra_columns(
    packed: DataFrame, original: DataFrame, **overrides: Column
) -> DataFrame:
    overrides["text"] = F.col("text")
    return packed.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in original.columns
        )
    )
