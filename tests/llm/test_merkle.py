import random
from collections import Counter

import pytest

from tests.llm.support import documents, make_edge_case_documents, generate_text
from tillroll.llm.merkle import compare_trees, fingerprint_documents, merkle_tree


def compare_text_pairs(spark, pairs):
    versions_df = documents(
        spark,
        ((doc_id, *pair) for doc_id, pair in enumerate(pairs)),
        "doc_id long, old string, new string",
    )
    trees_df = versions_df.select(
        "doc_id", merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    return sorted(
        trees_df.select("*", compare_trees("old", "new").alias("edit"))
        .select("*", "edit.*")
        .collect()
    )


def reference_similarity(old_text, new_text):
    shared_lines = Counter(old_text.split("\n")) & Counter(new_text.split("\n"))
    return (
        2
        * sum(len(line) + 1 for line in shared_lines.elements())
        / (len(old_text) + len(new_text) + 2)
    )


def test_root_hashes_match_iff_texts_are_equal(spark):
    rows = [
        *make_edge_case_documents(),
        *enumerate(["a\nb", "b\na", "a\nb\n", "a\n\nb", "ab", "\n", "\n" * 50_000], 60),
    ]

    actual = (
        fingerprint_documents(documents(spark, rows))
        .select("doc_id", "fingerprint", "tree.size")
        .collect()
    )

    assert Counter((row.doc_id, row.size - 1) for row in actual) == Counter(
        (doc_id, len(text or "")) for doc_id, text in rows
    )
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert len({row.fingerprint for row in actual if row.doc_id in (0, 1)}) == 1
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_insertion_is_located_and_changes_at_most_one_subtree(spark):
    lines = generate_text(8000).split("\n")
    new_text = "\n".join(
        [*lines[:90], "A new 🙂 paragraph.", "And another.", *lines[90:]]
    )

    (row,) = compare_text_pairs(spark, [("\n".join(lines), new_text)])

    assert row.removed == [] and [new_text[start:end] for start, end in row.added] == [
        "A new 🙂 paragraph.\nAnd another."
    ]
    old_digests, new_digests = (
        {section.digest for section in tree.children} for tree in (row.old, row.new)
    )
    assert len(old_digests) > 10 and len(old_digests - new_digests) <= 1


def test_diff_handles_reordered_lines_duplicates_and_empty_texts(spark):
    diffs = compare_text_pairs(
        spark, [(None, ""), ("a\nb", "b\na"), ("x\nab\nx", "x\ncd"), ("one", "other")]
    )

    assert [row.removed for row in diffs] == [[], [], [(2, 6)], [(0, 3)]]
    assert [row.added for row in diffs] == [[], [], [(2, 4)], [(0, 5)]]
    assert [row.likeness for row in diffs] == pytest.approx([1, 1, 1 / 3, 0])


def test_tree_similarity_matches_brute_force_paragraph_comparison(spark):
    rng = random.Random(2)
    lines = ["", *(generate_text(5, seed) for seed in range(30))]
    old_versions = [rng.choices(lines, k=rng.randint(1, 60)) for _ in range(100)]
    pairs = [
        (
            "\n".join(old_lines),
            "\n".join(rng.choice([line] * 9 + lines[:2]) for line in old_lines[1:]),
        )
        for old_lines in old_versions
    ]

    assert [row.likeness for row in compare_text_pairs(spark, pairs)] == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )
