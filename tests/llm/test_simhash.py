import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_document_texts,
)
from tests.support import get_physical_plan
from tillroll.llm import queries, simhash
from tillroll.llm.components import connected_components
from tillroll.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicates,
    build_prefix_masks,
)
from tillroll.llm.trie import PatriciaForest
from tillroll.sources.tables import create_literal_dataframe


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, budget):
    """Label each fingerprint with the smallest index in its connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= budget
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels


def generate_clustered_fingerprints(seed):
    """Generate isolated fingerprints, a dense and a sparse cluster, and chains with steps of 4 or 5 flipped bits."""
    rng = np.random.default_rng(seed)

    def flip_random_bits(value, n_bits):
        return value ^ sum(
            1 << bit for bit in rng.choice(64, n_bits, replace=False).tolist()
        )

    fingerprints = [
        0,
        2**63,
        2**64 - 1,
        *rng.integers(0, 2**64, 300, np.uint64).tolist(),
    ]
    fingerprints += [
        flip_random_bits(fingerprints[3], rng.integers(4)) for _ in range(400)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[4], rng.integers(3, 7)) for _ in range(400)
    ]
    for value in fingerprints[:60]:
        fingerprints += [
            value := flip_random_bits(value, rng.choice([4, 4, 4, 5])) for _ in range(8)
        ]
    return np.unique(np.array(fingerprints, np.uint64))


def partition(labels):
    return {
        frozenset(key for key in labels if labels[key] == label)
        for label in set(labels.values())
    }


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_components_match_brute_force(budget):
    fingerprints = generate_clustered_fingerprints(budget)
    forest = PatriciaForest(fingerprints, np.arange(len(fingerprints)) == 0)

    labels = forest.link(forest.left[forest.forks], forest.right[forest.forks], budget)

    assert labels.tolist() == brute_force_components(fingerprints, budget).tolist()


@pytest.mark.parametrize("n_fingerprints", [0, 10**8, 10**11])
def test_four_bit_flips_leave_at_least_one_prefix_unchanged(n_fingerprints):
    masks = build_prefix_masks(n_fingerprints, 4)
    bit_flips = (
        sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 3), 4)
    )

    assert len(masks) <= 35 and all(
        any(mask & flipped == 0 for mask in masks) for flipped in bit_flips
    )


@pytest.mark.parametrize(
    ("max_leaves", "mean_leaves"), [(32_768, 2048), (60, 2048), (60, 0.01)]
)
def test_partitioned_trie_components_match_brute_force(
    spark, monkeypatch, max_leaves, mean_leaves
):
    monkeypatch.setattr(simhash, "_MEAN_LEAVES", mean_leaves)
    monkeypatch.setattr(simhash, "_LEAVES_PER_WALK", 100)
    fingerprints = generate_clustered_fingerprints(max_leaves)
    signed = fingerprints.view(np.int64).tolist()
    fingerprints_df = create_literal_dataframe(spark, zip(signed), "fingerprint long")

    actual = dict(
        find_hamming_components(
            fingerprints_df, SimHashConfig(max_leaves=max_leaves)
        ).collect()
    )

    assert partition(dict(zip(signed, signed)) | actual) == partition(
        dict(zip(signed, brute_force_components(fingerprints, 4)))
    )


def test_empty_partitions_do_not_drop_edges(spark):
    four_block_flip_mask = 1 << 13 | 1 << 26 | 1 << 39 | 1 << 52
    pairs = [
        (0x1FF << shift, 0x1FF << shift ^ four_block_flip_mask)
        for shift in (14, 27, 40, 53)
    ]
    fingerprints_df = create_literal_dataframe(
        spark, ((value,) for pair in pairs for value in pair), "fingerprint long"
    )

    actual = dict(
        find_hamming_components(fingerprints_df, SimHashConfig(max_leaves=1)).collect()
    )

    assert partition(actual) == set(map(frozenset, pairs))


def test_long_path_and_star_graphs_form_two_components(spark):
    edges = [
        *((node, node + 1) for node in range(100)),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7, 7),
    ]

    actual = dict(
        connected_components(
            create_literal_dataframe(spark, edges, "a long, b long")
        ).collect()
    )

    assert partition(actual) == {
        frozenset(range(101)),
        frozenset([2000, *range(1000, 1200)]),
    }


def test_shingle_hash_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(xxhash64(lit("Évery word here counts"))).first()[0]

    assert SimHashConfig().fingerprint("Évery\tWORD  here\ncounts".encode()) == expected


def test_edge_case_fingerprints_and_components_match_reference(spark):
    rows = [
        *make_edge_case_documents(20_000),
        (None, "word"),
        *((100 + i, "WORD ") for i in range(300)),
    ]
    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        min_doc_ids.setdefault(reference_fingerprint(text), doc_id)

    actual = find_near_duplicates(documents(spark, rows)).collect()

    expected = [
        (doc_id, fingerprint := reference_fingerprint(text), min_doc_ids[fingerprint])
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    long_text = generate_text(3000)
    other_texts = [generate_text(80, seed) for seed in range(1, 5)]
    near_duplicates = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text.upper()),
        (4, long_text),
    ]
    distinct_rows = [
        (7, other_texts[0]),
        (8, other_texts[1]),
        (8, other_texts[2]),
        (None, other_texts[3]),
        (9, None),
    ]
    docs_df = documents(
        spark, [*near_duplicates, *distinct_rows, (7, other_texts[0]), (10, "")]
    )

    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        [near_duplicates[1], *distinct_rows]
    )


def test_deduplication_shuffles_documents_once(spark, small_data):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = get_physical_plan(
            drop_near_duplicates(queries.read_raw_table(spark, small_data, "documents"))
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    assert plan.split("FileScan")[0].count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_components_query_matches_brute_force(spark, medium_data):
    texts = dict(sorted(read_document_texts(medium_data).items()))
    doc_ids = list(texts)
    fingerprints = [
        SimHashConfig().fingerprint(text.encode()) % 2**64 for text in texts.values()
    ]
    component_ids = [
        doc_ids[label] for label in brute_force_components(fingerprints, 4)
    ]

    actual = sorted(queries.simhash_components(spark, medium_data).collect())

    assert len(set(component_ids)) < len(set(fingerprints))
    assert actual == list(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )
