"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from playa.llm import near_duplicates
from playa.llm.linking import link_within_groups
from playa.llm.minhash import Similarity, sketch_matrix
from playa.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from playa.llm.rare_shingles import rare_shingle_groups
from playa.operators import components
from playa.scratch import materialize
from tests.llm.prose import (
    TEXT_SCHEMA,
    ascii_lower,
    generate_text,
    replace_random_words,
    tokenize_words,
)
from tests.support import assert_same_rows


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_expected_clusters(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_words(ascii_lower(text or ""))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = itertools.combinations(filter(shingles.get, shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (node, len(shingles[node]), cluster_id, node == cluster_id)
        for node, cluster_id in label_connected_components(shingles, edges).items()
    ]


@pytest.mark.parametrize(("shared", "deviation"), [(100, 0), (95, 0.017), (80, 0.034)])
def test_odd_sketches_estimate_high_similarities(shared, deviation):
    similarity = Similarity(shingle_words=1)
    texts = [
        [" ".join(f"{pair}/{word}" for word in range(size)) for pair in range(500)]
        for size in (100, shared)
    ]
    full_signatures, subset_signatures = (
        similarity.signatures(pa.array(batch)) for batch in texts
    )
    sketches = [
        sketch_matrix(signatures.field("sketch"))
        for signatures in (full_signatures, subset_signatures)
    ]
    estimates = similarity.estimate(*sketches)
    assert (
        estimates.mean() == pytest.approx(shared / 100, abs=0.005)
        and estimates.std() <= deviation
    )
    assert similarity.is_plausible(*sketches).all()
    assert (
        np.equal(
            full_signatures.field("buckets").to_pylist(),
            subset_signatures.field("buckets").to_pylist(),
        )
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize(("size", "block_documents"), [(2, 8), (5, 512)])
def test_clusters_match_all_pairs_reference(frame, size, block_documents):
    base_text = generate_text("base", 100)
    passage = generate_text("passage", 60)
    words = [f"w{i}" for i in range(200)]
    texts = [replace_random_words(base_text, seed, seed % 9) for seed in range(90)]
    texts += [f"{passage} {generate_text(seed, 5 + seed)}" for seed in range(30)]
    # Add a chain of sliding windows, plus one pair at the similarity threshold and one just below it.
    texts += [" ".join(words[start : start + 50]) for start in range(0, 150, 4)]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(count + size - 1))
        for prefix, count in zip("aabb", [50, 40, 50, 39])
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a  B",
        "a b c",
    ]
    rows = list(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    clusters_df = near_duplicate_groups(
        frame(rows, TEXT_SCHEMA), Similarity(size), block_documents
    )
    assert_same_rows(clusters_df, compute_expected_clusters(rows, size))


def test_oversized_group_preserves_edges_missed_by_pivots(frame, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    ids = random.Random(2).sample(range(300), 120)

    def make_neighbour_predicate(rows):
        doc_ids = rows["doc_id"].to_numpy()
        return lambda left, right: abs(doc_ids[left] - doc_ids[right]) <= 2

    members_df = frame(
        [(1, doc_id, 1, 0) for doc_id in ids],
        "group int, doc_id long, weight int, centrality int",
    )
    edges = [(a, b) for a, b in itertools.combinations(ids, 2) if abs(a - b) <= 2]
    assert_same_rows(
        link_within_groups(members_df, make_neighbour_predicate, 10),
        label_connected_components(sum(edges, ()), edges).items(),
    )


def make_unique_text(prefix, num_words):
    return " ".join(f"{prefix}/{i}" for i in range(num_words))


@pytest.mark.parametrize(
    ("own", "divided"), [(40, "_finer_buckets"), (14, "_finer_neighbourhoods")]
)
def test_splits_groups_of_templated_pages_without_losing_edges(
    frame, monkeypatch, own, divided
):
    original_split = getattr(near_duplicates, divided)
    calls = []
    monkeypatch.setattr(
        near_duplicates, divided, lambda *args: calls.append(1) or original_split(*args)
    )
    template = make_unique_text("template", 100)
    texts = [
        f"{template} {make_unique_text(page, own + page % 5)}" for page in range(150)
    ]
    texts += [
        f"{text} {make_unique_text(f'reply{page}', 24 + page)}"
        for page, text in enumerate(texts[:16])
    ]
    texts += [f"{template} {make_unique_text('short', 10)}"]
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicate_groups(frame(rows, TEXT_SCHEMA), block_documents=2),
        compute_expected_clusters(rows, 5),
    )
    assert calls


def test_every_similar_pair_shares_a_rare_shingle_group(frame):
    rng = random.Random(3)
    shingles = [set(rng.sample(range(13), rng.randint(1, 12))) for _ in range(200)]
    rows = [
        (doc_id, " ".join(map(str, words)), doc_id)
        for doc_id, words in enumerate(shingles)
    ]
    memberships = rare_shingle_groups(
        frame(rows, f"{TEXT_SCHEMA}, component long"), Similarity(shingle_words=1)
    ).collect()
    groups = [
        {row.group for row in memberships if row.doc_id == doc_id}
        for doc_id in range(len(shingles))
    ]
    pairs = itertools.combinations(range(len(shingles)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    assert len(similar_pairs) > 100 and all(
        groups[a] & groups[b] for a, b in similar_pairs
    )


def test_rare_shingle_groups_exclude_boilerplate_and_already_linked_pairs(frame):
    pages = [
        f"{make_unique_text('template', 100)} {make_unique_text(page, 14)}"
        for page in range(50)
    ]
    rows = [(page, text, page) for page, text in enumerate(pages)]
    rows += [(100, f"{pages[0]} more", 100), (101, f"{pages[1]} more", 1)]
    groups_df = rare_shingle_groups(
        frame(rows, f"{TEXT_SCHEMA}, component long"), Similarity()
    )
    assert_same_rows(groups_df.select("doc_id").distinct(), [(0,), (100,)])


def test_handles_edge_case_documents(frame):
    long_text = generate_text("long", 300_000)
    expected = [
        (1, long_text),
        (3, "twice"),
        (4, "first form"),
        (None, "twice"),
        (None, "twice"),
        (6, None),
    ]
    rows = [
        *expected,
        (2, replace_random_words(long_text, 1, 2000)),
        (3, "twice"),
        (4, "second form"),
        (5, "Twice"),
    ]
    docs_df = frame(rows, TEXT_SCHEMA).selectExpr(
        "*", "'mine' AS kept", "1 AS sketch", "2 AS `a.b`"
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, "mine", 1, 2) for row in expected]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(frame, rows):
    assert_same_rows(
        near_duplicate_groups(frame(rows, TEXT_SCHEMA)),
        compute_expected_clusters(rows, 5),
    )


def test_merges_components_across_groups_without_single_task_bottleneck(
    frame, setting, monkeypatch
):
    monkeypatch.setattr(
        components,
        "_label_in_tasks",
        lambda *_: pytest.fail("one task got the whole graph"),
    )
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(3).sample(range(-30, 30), 60)
    edges = [
        *itertools.pairwise(nodes[:40]),
        *((nodes[40], leaf) for leaf in nodes[41:]),
    ]
    rows = [
        (group, doc_id, 1, 0) for group, edge in enumerate(edges) for doc_id in edge
    ]
    members_df = frame(rows, "group long, doc_id long, weight long, centrality long")
    components_df = link_within_groups(
        members_df, lambda _: lambda left, right: np.ones(len(left), bool), 10
    )
    assert_same_rows(
        components_df, list(label_connected_components(nodes, edges).items())
    )


def test_uses_at_most_one_python_worker_per_task(frame, written):
    text = generate_text("base", 200)
    rows = [
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (3, generate_text("other", 200)),
    ]
    assert_same_rows(
        drop_near_duplicates(frame(rows, TEXT_SCHEMA)).select("doc_id"), [(1,), (3,)]
    )
    assert (
        max(
            len(re.findall(r"\) (MapInArrow|ArrowEvalPython)", plan))
            for plan in written
        )
        == 1
    )


def test_small_graph_does_not_write_one_file_per_shuffle_partition(
    spark, setting, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    file_counts = []
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", str(4 * num_cores))

    def materialize_and_count_files(df):
        materialized_df = materialize(df)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(components, "materialize", materialize_and_count_files)
    edges_df = spark.range(1000, numPartitions=num_cores).selectExpr(
        "id AS src", "id + 500 AS dst"
    )
    assert_same_rows(
        components.global_connected_components(edges_df),
        [(node, node % 500) for node in range(1500)],
    )
    assert max(file_counts) <= num_cores
