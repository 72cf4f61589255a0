"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from haulyard.llm import jobs, near_dedup
from haulyard.llm.components import connected_components, links_in_groups
from haulyard.llm.near_dedup import (
    BBitMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    read_texts,
)
from tests.support import assert_rows_equal, create_df


def get_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} - {()}


def find_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        min_root, max_root = sorted([roots[a], roots[b]])
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_near_dedup(texts, threshold_percent):
    shingle_sets = [set(map(hash, get_shingles(text))) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a) < 2 * len(b) < 4 * len(a) and not a.isdisjoint(b)
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = find_connected_components(len(texts), edges)
    return [
        (len(shingles), root, root == doc_id)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


def test_job_matches_brute_force_components(spark, corpus_dir):
    actual = collect_ordered_by_id(
        jobs.near_duplicates(spark, corpus_dir), "n_shingles", "component_id", "kept"
    )
    assert actual == brute_force_near_dedup(read_texts(corpus_dir), 85)


def test_finds_all_matches_in_groups_exceeding_block_size(spread_spark):
    rng = random.Random(1)
    words = generate_text("edge", 24).split()
    texts = [
        apply_random_edits(generate_text("crowd", 200), rng.randrange(5), rng)
        for _ in range(60)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[7 * n :][:100]) for n in range(20)
    ]
    # Sets of 20, 17 and 14 shingles give Jaccard similarities of exactly 85% and just below.
    texts += [" ".join(words[:size]) for size in (24, 21, 18)]
    texts += ["Two  words", "two\nWORDS", "É", "é", "", "", None]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spread_spark, texts), BBitMinHash(85), block_rows=6
    )
    assert collect_ordered_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 85)


@pytest.mark.parametrize("crowd_blocks", [0, 5])
def test_splits_hot_bucket_from_shared_passage_without_losing_matches(
    spark, crowd_blocks
):
    rng = random.Random(2)
    words = generate_text("edge", 24).split()
    texts = [
        f"{generate_text('passage', 150)} {generate_text(n, 60)}" for n in range(150)
    ]
    texts += [apply_random_edits(text, rng.randrange(1, 6), rng) for text in texts[:20]]
    texts += [" ".join(words[:size]) for size in (24, 21, 18)]
    with (
        patch.object(near_dedup, "_CROWD_BLOCKS", crowd_blocks),
        patch.object(near_dedup, "links_in_groups", wraps=links_in_groups) as links_spy,
    ):
        result_df = find_near_duplicates(
            create_documents_df(spark, texts), BBitMinHash(85), block_rows=4
        )
    assert collect_ordered_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 85)
    assert links_spy.call_args.args[0].count() < 60


def test_keeps_one_row_per_component_with_duplicate_ids(spark):
    rows = [(5, generate_text(1))] * 2 + [
        (5, generate_text(1) + " more"),
        (None, generate_text(1)),
        (5, generate_text(2)),
    ]
    rows += [
        (None, generate_text(3)),
        (None, generate_text(3).upper().replace("É", "é")),
        (8, None),
        (9, None),
    ]
    deduped_df = drop_near_duplicates(create_df(spark, rows, DOCUMENTS_SCHEMA))
    assert_rows_equal(deduped_df.select("doc_id"), [(5,), (5,), (None,), (8,), (9,)])


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_similarity_estimate_corrects_for_random_collisions(bits):
    minhash = BBitMinHash(bits=bits, shingle_words=1)
    for n_shared, similarity in ((0, 0.0), (200, 0.5), (300, 1.0)):
        parts = [
            (generate_text(n // 2, n_shared), generate_text(f"own{n}", 300 - n_shared))
            for n in range(60)
        ]
        _, signatures = minhash.sketch(minhash.sets(pa.array(map(" ".join, parts))))
        assert signatures[0].nbytes <= minhash.n_minima * bits / 8 + 8
        estimates = minhash.estimate(signatures[::2], signatures[1::2])
        assert estimates.mean() == pytest.approx(similarity, abs=0.03)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(70, 90))]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    roots = enumerate(find_connected_components(100, edges))
    assert_rows_equal(
        connected_components(edges_df),
        [(node, root) for node, root in roots if node != root],
    )


def test_large_group_is_split_across_tasks(spark):
    def build_matcher(tile):
        assert len(tile) < 60
        nodes = tile["node"].to_numpy()
        return lambda row, candidates: np.equal(nodes[candidates] % 2, nodes[row] % 2)

    members_df = spark.range(200).selectExpr("0L AS group", "id AS node", "1 AS weight")
    components_df = connected_components(links_in_groups(members_df, build_matcher, 10))
    assert_rows_equal(components_df, [(node, node % 2) for node in range(2, 200)])
