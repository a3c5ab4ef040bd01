"""Tests for Order MinHash, banded alignment and near-duplicate clustering."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis.strategies import integers, lists

from creditloom.llm import components, crowded_buckets, near_duplicates, shared_kmers
from creditloom.llm.components import connected_components
from creditloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from creditloom.llm.order_minhash import (
    OrderMinHash,
    banded_edit_distance,
    is_within_edit_distance,
)
from creditloom.llm.shared_kmers import find_overlapping_classes
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import create_df, collect_sorted_rows, session_settings


def edit_distance(first, second):
    previous = list(range(len(second) + 1))
    for row, first_token in enumerate(first, 1):
        current = [row]
        for column, second_token in enumerate(second, 1):
            substitution_cost = previous[column - 1] + (first_token != second_token)
            current.append(
                min(substitution_cost, previous[column] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def reference_component_ids(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in component_by_node.items()}


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"new{seed}x{i}"
        words[position : position + rng.choice([0, 1])] = [new_word] * rng.choice(
            [0, 1, 1]
        )
    return " ".join(words)


def count_shared_buckets(sketch, *texts):
    first, second = sketch.buckets(pa.array(texts)).to_pylist()
    return len(set(first) & set(second))


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    lists(integers(2, 4), max_size=14),
    lists(integers(2, 4), max_size=14),
    integers(0, 16),
)
def test_banded_edit_distance_is_exact_up_to_limit(first, second, limit):
    expected = edit_distance(first, second)
    actual = banded_edit_distance(
        np.array(first, np.uint64), np.array(second, np.uint64), limit
    )
    assert actual == (expected if expected <= limit else None)


def test_similarity_check_is_exact_at_threshold():
    words = [f"w{i}" for i in range(1000)]
    candidates = [
        " ".join(words[:800]),
        " ".join(words[:799]),
        " \n".join(words).upper(),
    ]
    is_similar = OrderMinHash().are_similar(
        pa.array([" ".join(words)] * 3), pa.array(candidates)
    )
    assert is_similar.to_pylist() == [True, False, True]


def test_sketch_is_sensitive_to_order_and_repetition():
    sketch = OrderMinHash(functions=400)
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    assert (
        count_shared_buckets(sketch, f"{first} {second}", f"{first}\n{second}") == 400
    )
    assert count_shared_buckets(sketch, f"{first} {second}", f"{second} {first}") < 80
    assert count_shared_buckets(sketch, first, f"{first} {first} {first}") < 20
    truncated = " ".join(first.split()[:241])
    assert count_shared_buckets(sketch, first, truncated) == pytest.approx(
        400 * 0.8**4, rel=0.25
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (7, 7),
        (-1, -1),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = reference_component_ids({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_df(spark, "one long, other long", edges + edges[:9])
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_classes_match_all_pairs_alignment(spark):
    base_texts = [generate_text(seed, 90) for seed in range(6)]
    texts = [
        *base_texts,
        *base_texts[:2],
        *(apply_random_edits(base_texts[seed % 4], 1, seed) for seed in range(12)),
    ]
    shifted_text = base_texts[4]
    for seed in range(12):
        shifted_text = " ".join(
            [*shifted_text.split()[3:], *generate_text(50 + seed, 3).split()]
        )
        texts.append(shifted_text)
    base_words = base_texts[5].split()
    texts += [" ".join(base_words[45:] + base_words[:45]), " ".join(base_words[:60])]
    words = [text.split() for text in texts]
    edges = [
        (src, dst)
        for (src, first), (dst, second) in combinations(enumerate(words), 2)
        if 5 * edit_distance(first, second) <= max(len(first), len(second))
    ]
    expected = list(reference_component_ids(range(len(texts)), edges).values())
    actual = collect_sorted_rows(
        find_near_duplicate_classes(create_documents_df(spark, enumerate(texts)))
    )
    assert actual == [
        (doc_id, root, expected.count(root)) for doc_id, root in enumerate(expected)
    ]
    assert len(set(expected)) == 8


def test_skewed_bucket_finds_all_matches_and_prunes_dissimilar_pairs(
    spark, monkeypatch
):
    class SingleBucketMinHash(OrderMinHash):
        def buckets(self, texts):
            return pa.array([[0]] * len(texts))

    passage = generate_text(0, 60)
    original_aligned = near_duplicates._aligned
    pair_counts = []

    def aligned_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_aligned(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", aligned_spy)
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 5)
    texts = [f"{passage} {generate_text(seed, 50)}" for seed in range(1, 301)]
    texts += [
        f"{text} {suffix}" for text in texts[100:108] for suffix in ("one", "two")
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_classes(
            create_documents_df(spark, enumerate(texts)), SingleBucketMinHash()
        )
    )
    assert [root for _, root, _ in actual] == [
        *range(300),
        *sorted([*range(100, 108)] * 2),
    ]
    assert len(pair_counts) > 2 and sum(pair_counts) <= len(texts) + 24 * 23 / 2


def test_deduplicates_edge_case_rows_to_one_per_class(odd_docs):
    class_by_doc_id = {
        doc_id: class_info
        for doc_id, *class_info in collect_sorted_rows(
            find_near_duplicate_classes(odd_docs)
        )
    }
    assert class_by_doc_id == {
        **dict.fromkeys([1, 2, 3], [1, 3]),
        **{doc_id: [doc_id, 1] for doc_id in (-7, 4, 8, 2**62, None)},
        5: [5, 2],
    }
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_df = odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(expected_df)


def test_drops_long_near_duplicates_and_prefers_non_null_id(spark):
    text = generate_text(1, 60_000)
    rows = [
        (None, text),
        (9, apply_random_edits(text, 300, 1)),
        (3, apply_random_edits(text, 200, 2)),
        (3, generate_text(2, 50)),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(deduplicated_df) == sorted(rows[2:])


def test_empty_input_produces_no_classes(no_docs):
    assert collect_sorted_rows(find_near_duplicate_classes(no_docs)) == []


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(lists(integers(2, 4), max_size=80), lists(integers(2, 4), max_size=80))
def test_is_within_edit_distance_is_exact_at_boundary(first, second):
    distance = edit_distance(first, second)
    hashes = [np.uint64(first), np.uint64(second)]
    assert is_within_edit_distance(*hashes, distance)
    assert not is_within_edit_distance(*hashes, distance - 1)


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 10)
    rng = random.Random(5)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(70)]
    expected = reference_component_ids(range(80), edges)
    components_df = connected_components(
        create_df(spark, "one long, other long", edges).repartition(4)
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_shared_kmers_are_counted_exactly_without_explode(spark):
    sketch = OrderMinHash()
    passage = generate_text(0, 100)
    rows = [
        (seed % 30, f"{generate_text(seed, 5 + seed)} {passage}")
        for seed in range(1, 41)
    ]
    kmer_lists = sketch.kmers(pa.array([text for _, text in rows])).to_pylist()
    doc_kmers = [(root, set(kmers)) for (root, _), kmers in zip(rows, kmer_lists)]
    expected = []
    for root in range(30):
        member_kmers = [kmers for doc_root, kmers in doc_kmers if doc_root == root]
        other_kmers = set().union(
            *(kmers for doc_root, kmers in doc_kmers if doc_root != root)
        )
        if len(set().union(*member_kmers) & other_kmers) >= int(
            min(map(len, member_kmers)) * sketch.similarity
        ):
            expected.append((root,))
    overlapping_df = find_overlapping_classes(
        create_df(spark, "root long, text string", rows), 10**7, sketch
    )
    assert collect_sorted_rows(overlapping_df) == expected and 0 < len(expected) < 30
    assert (
        "explode" not in overlapping_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_common_passage_does_not_emit_a_row_per_class_per_shard(spark, monkeypatch):
    passage = generate_text(0, 100)
    original_counted = shared_kmers._counted
    emitted_rows = spark.sparkContext.accumulator(0)

    def counted_spy(shard: pa.Table) -> pa.Table:
        counts = original_counted(shard)
        emitted_rows.add(len(counts))
        return counts

    monkeypatch.setattr(shared_kmers, "_counted", counted_spy)
    suffixes = [" ".join(f"w{root}x{i}" for i in range(60)) for root in range(300)]
    rows = [
        (root, f"{passage} {suffix}") for root, suffix in enumerate([*suffixes, "end"])
    ]
    class_texts_df = create_df(spark, "root long, text string", rows)
    assert collect_sorted_rows(
        find_overlapping_classes(class_texts_df, 10**8, OrderMinHash())
    ) == [(300,)]
    assert 0 < emitted_rows.value <= 3 * len(rows)


@pytest.mark.parametrize("texts_per_slice", [1, 7])
def test_shared_kmers_are_counted_exactly_across_slices(spark, texts_per_slice):
    sketch = OrderMinHash(shingle_words=1)
    rng = random.Random(1)
    word_sets = [set(rng.sample(range(2_000), 20)) for _ in range(120)]
    roots = [*range(40), *(rng.randrange(0, 40, 3) for _ in range(60)), *[17] * 20]
    expected = []
    for root in range(40):
        member_words = [
            words for doc_root, words in zip(roots, word_sets) if doc_root == root
        ]
        other_words = set().union(
            *(words for doc_root, words in zip(roots, word_sets) if doc_root != root)
        )
        if len(set().union(*member_words) & other_words) >= 16:
            expected.append((root,))
    rows = [(root, " ".join(map(str, words))) for root, words in zip(roots, word_sets)]
    rows += [row for row in rows if roots.count(row[0]) == 1] * 3
    class_texts_df = create_df(spark, "root long, text string", rows)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": texts_per_slice}
    ):
        actual = collect_sorted_rows(
            find_overlapping_classes(class_texts_df, 0, sketch)
        )
    assert actual == expected and 0 < len(expected) < 40


def test_near_misses_are_not_paired_with_every_member_of_large_class(
    spark, monkeypatch
):
    class FixedBucketsMinHash(OrderMinHash):
        def buckets(self, texts):
            return pa.array([[0, 1, 2]] * len(texts))

    passage = generate_text(0, 100)
    original_aligned = near_duplicates._aligned
    pair_counts = []

    def aligned_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_aligned(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", aligned_spy)
    texts = [f"{passage} copy{i}" for i in range(150)]
    texts += [
        f"{generate_text(seed, 40)} {passage} {suffix}"
        for seed in range(1, 16)
        for suffix in ("a", "b")
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_classes(
            create_documents_df(spark, enumerate(texts)), FixedBucketsMinHash()
        )
    )
    assert [root for _, root, _ in actual] == [
        *[0] * 150,
        *sorted([*range(150, 180, 2)] * 2),
    ]
    assert sum(pair_counts) <= 3 * len(texts)


@pytest.mark.parametrize("block_texts", [9, 512])
def test_tiled_components_match_pairwise_alignment_within_buckets(
    spark, monkeypatch, block_texts
):
    monkeypatch.setattr(crowded_buckets, "BLOCK_TEXTS", block_texts)
    rng = random.Random(2)
    texts = [
        None,
        " ",
        *(
            apply_random_edits(generate_text(n % 3, 30), rng.randrange(9), n)
            for n in range(100)
        ),
    ]
    words = [(text or "").split() for text in texts]
    roots = [2 if node % 10 == 9 else node for node in range(len(texts))]
    buckets = [[0, 1, *rng.sample(range(2, len(texts)), 35)] for _ in range(4)]
    members = [
        (bucket, bucket % 2, node, roots[node], (node + bucket) % 4 == 0)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    edges = [
        (root, roots[candidate])
        for bucket, _, node, root, is_pivot in members
        for candidate in buckets[bucket]
        if is_pivot
        and 5 * edit_distance(words[node], words[candidate])
        <= max(len(words[node]), len(words[candidate]))
    ]
    members_df = create_df(
        spark,
        "bucket long, majority long, node long, root long, drawn boolean",
        members,
    )
    texts_df = create_df(spark, "node long, text string", list(enumerate(texts)))
    actual_edges = collect_sorted_rows(
        crowded_buckets.find_links_tiled(
            members_df, members_df["drawn"], texts_df, OrderMinHash(), 1
        )
    )
    expected = reference_component_ids(roots, edges)
    assert reference_component_ids(roots, actual_edges) == expected
    assert 10 < len(set(expected.values())) < 80
    tiles_per_text = len(texts) // block_texts + 1
    assert len(actual_edges) < tiles_per_text * len({member[1:3] for member in members})
