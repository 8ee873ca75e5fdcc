"""Near-duplicate document clustering with MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. Those that share an LSH bucket and have similar odd
sketches form *candidate clusters*; this step shuffles 64 bytes per document and no text. Texts are then co-located only
within a candidate cluster, to verify its edges on the full shingle sets. A large bucket or candidate cluster with few
matches, such as pages generated from one template, is split by rare shingles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.llm.identity import deduplicate_by_id
from playa.llm.linking import PairTest, link_within_groups
from playa.llm.minhash import SIGNATURE_FIELDS, Similarity, sketch_matrix
from playa.llm.rare_shingles import rare_shingle_groups
from playa.llm.texts import with_text_fields
from playa.operators.sizing import broadcast_if_small
from playa.scratch import leaves_only_result, materialize

BLOCK_DOCUMENTS = 512
# When sizing blocks for exact verification, a text counts as one document per this many shingles, rounded up.
_SHINGLES_PER_WEIGHT = 1000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (minimum id in its connected component) and ``kept``.

    Word comparison ignores ASCII case. A null text or one without words has no shingles and no matches. Rows are
    deduplicated by id, see :func:`deduplicate_by_id`. A row with a null id is kept, unmatched, with a null component.
    Other columns are ignored, and empty input returns no rows. Each task compares about ``2 * block_documents``
    documents at a time; the block size does not affect the result.
    """
    return _cluster_documents(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity, block_documents
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all input columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _cluster_documents(docs, similarity, block_documents)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


@leaves_only_result
def _cluster_documents(
    docs: DataFrame, similarity: Similarity, block_documents: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = materialize(
        with_text_fields(texts, similarity.signatures, SIGNATURE_FIELDS).drop("text")
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = _find_exact_duplicates(valid_signatures)
    unique_signatures = valid_signatures.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    candidates = _find_bucket_collisions(unique_signatures)

    by_bucket = candidates.selectExpr(
        "explode(buckets) AS group", "doc_id", "1 AS weight", "centrality", "sketch"
    )
    split_buckets = partial(_finer_buckets, similarity, texts)
    clusters = link_within_groups(
        by_bucket,
        partial(_make_sketch_pair_test, similarity),
        block_documents,
        split_buckets,
    )

    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    cluster_members = candidates.join(clusters, "doc_id").select(
        F.col("component").alias("group"), "doc_id", weight, "centrality", "sketch"
    )
    with_texts = materialize(
        texts.join(broadcast_if_small(materialize(cluster_members)), "doc_id")
    )
    with_texts = with_texts.withColumn("text", F.make_valid_utf8("text").cast("binary"))
    split_clusters = partial(_finer_neighbourhoods, similarity, block_documents)
    components = link_within_groups(
        with_texts,
        partial(_make_jaccard_pair_test, similarity),
        block_documents,
        split_clusters,
    )

    return (
        signatures.join(duplicates, "doc_id", "left")
        .withColumn("original", F.coalesce("original", "doc_id"))
        .join(components.withColumnRenamed("doc_id", "original"), "original", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "original").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a lower id, with the minimum such id as ``original``."""
    digests = signatures.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("holders")
    )
    shared = materialize(digests.filter("holders > 1").drop("holders"))
    return materialize(
        signatures.join(shared, "set_digest")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return documents with LSH collisions, with only the shared ``buckets`` and their total size as ``centrality``."""
    doc_buckets = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        doc_buckets.groupBy("bucket").count().filter("count > 1")
    )
    memberships = (
        doc_buckets.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )
    return materialize(
        memberships.join(signatures.select("doc_id", "n_shingles", "sketch"), "doc_id")
    )


def _finer_buckets(
    similarity: Similarity, texts: DataFrame, crowds: DataFrame
) -> DataFrame:
    members = materialize(crowds.select("doc_id", "component", "sketch").distinct())
    groups = rare_shingle_groups(
        texts.join(broadcast_if_small(members), "doc_id"), similarity
    )
    return _with_sketches(groups, members)


def _finer_neighbourhoods(
    similarity: Similarity, block_documents: int, crowds: DataFrame
) -> DataFrame:
    groups = rare_shingle_groups(
        crowds.withColumn("text", F.col("text").cast("string")), similarity
    )
    subclusters = link_within_groups(
        _with_sketches(groups, crowds),
        partial(_make_sketch_pair_test, similarity),
        block_documents,
    )
    centralities = groups.groupBy("doc_id").agg(F.max("centrality").alias("centrality"))
    members = materialize(
        subclusters.withColumnRenamed("component", "group").join(centralities, "doc_id")
    )
    return materialize(
        crowds.select("doc_id", "weight", "sketch", "text").join(
            broadcast_if_small(members), "doc_id"
        )
    )


def _with_sketches(groups: DataFrame, members: DataFrame) -> DataFrame:
    return materialize(
        groups.join(members.selectExpr("doc_id", "1 AS weight", "sketch"), "doc_id")
    )


def _make_sketch_pair_test(similarity: Similarity, rows: pa.Table) -> PairTest:
    sketches = sketch_matrix(rows["sketch"])
    return lambda left, right: similarity.is_plausible(sketches[left], sketches[right])


def _make_jaccard_pair_test(similarity: Similarity, rows: pa.Table) -> PairTest:
    sketch_test = _make_sketch_pair_test(similarity, rows)
    bitsets = _shingle_bitsets(similarity, rows)

    def meets_threshold(left: int, right: int) -> bool:
        intersection = bitsets[left] & bitsets[right]
        union = bitsets[left] | bitsets[right]
        return 100 * intersection.bit_count() >= similarity.percent * union.bit_count()

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = sketch_test(left, right)
        is_match[is_match] = list(
            map(meets_threshold, left[is_match].tolist(), right[is_match].tolist())
        )
        return is_match

    return verify_pairs


def _shingle_bitsets(similarity: Similarity, rows: pa.Table) -> list[int]:
    """Encode each row's exact shingle set as an integer bitset, with one bit per distinct shingle in its tile."""
    bitsets, shingle_ids, current_tile = [], {}, None
    for tile, text in zip(rows["tile"].to_pylist(), rows["text"], strict=True):
        if tile != current_tile:
            shingle_ids, current_tile = {}, tile
        indices = [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in similarity.shingles(text.as_py())
        ]
        bits = np.zeros(len(shingle_ids), bool)
        bits[indices] = True
        bitsets.append(int.from_bytes(np.packbits(bits, bitorder="little"), "little"))
    return bitsets
