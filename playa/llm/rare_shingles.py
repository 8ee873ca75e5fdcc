"""Split large groups of documents that share a template or passage, without losing any near-duplicate pair.

Implements prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). Sort all shingles by ascending document
frequency and take the first one that two documents share. Earlier shingles are mismatches, and the overlap is limited
to the suffix starting there. Near duplicates must therefore share one of their rarest shingles, which are seldom
boilerplate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.llm.minhash import Similarity
from playa.llm.texts import apply_text_udf
from playa.scratch import leaves_only_result, materialize


@leaves_only_result
def rare_shingle_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``centrality`` rows where near duplicates in different components share a group.

    ``docs`` must have a unique ``doc_id``, the ``text`` and the document's current ``component``. The member with the
    highest centrality has the fewest shingles rarer than the group's, so it is the most likely to match the others.
    """
    shingles = apply_text_udf(similarity.shingle_hashes, "array<long>").alias(
        "shingles"
    )
    shingle_sets = materialize(docs.select("doc_id", "component", shingles))
    postings = shingle_sets.select(
        "doc_id", "component", F.size("shingles").alias("size"), "shingles"
    )
    postings = postings.select(
        "doc_id", "component", "size", F.explode("shingles").alias("group")
    )
    shared_shingles = materialize(postings.groupBy("group").count().filter("count > 1"))

    def can_match(n_mismatches: Column) -> Column:
        return similarity.percent * n_mismatches <= (100 - similarity.percent) * F.col(
            "from_here"
        )

    # Rank by descending frequency to avoid ranking shingles that occur in only one document.
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy(F.desc("count"), "group"))
        .cast("long")
    )
    ranked = postings.join(shared_shingles, "group").withColumn(
        "from_here", suffix_length
    )
    prefixes = materialize(
        ranked.withColumn("rarer", F.expr("size - from_here")).filter(
            can_match(F.col("rarer"))
        )
    )
    group_stats = prefixes.groupBy("group").agg(
        F.min("rarer").alias("fewest_rarer"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    return (
        prefixes.join(materialize(group_stats.filter("is_open")), "group")
        .filter(can_match(F.col("rarer") + F.col("fewest_rarer")))
        .select("group", "doc_id", (-F.col("rarer")).alias("centrality"))
    )
