"""Merkle tree fingerprints for documents: equal roots mean equal texts, and differing subtrees locate the edits.

The leaves are newline-delimited paragraphs, grouped into sections by content-defined chunking. A section ends at an
empty paragraph or at one whose hash meets the boundary condition (one in eight on average). Inserting a paragraph
therefore changes one section without shifting the boundaries of the others.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    sequence,
    sha2,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.columns import let, sanitize_text
from tillroll.llm.workers import ddl_to_arrow_schema

# A paragraph ends its section if its hex digest sorts before this value.
_SECTION_BOUNDARY = "2"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_DIFF_SCHEMA = f"likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"


def _digest(level: str, content: Column) -> Column:
    """Hash the content with a level prefix for domain separation, so no text can collide with an internal node."""
    return sha2(concat(lit(f"{level}:"), content), 256).alias("digest")


def _build_leaf(paragraph: Column) -> Column:
    return struct(
        _digest("paragraph", paragraph), (length(paragraph) + 1).alias("size")
    )


def _build_parent(level: str, children: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        size = aggregate(nodes, lit(0), lambda acc, child: acc + child["size"])
        return struct(
            _digest(level, array_join(nodes["digest"], "")),
            size.alias("size"),
            nodes.alias("children"),
        )

    return let(children, build_node)


def _build_sections(leaves: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        return when(
            (leaf["size"] == 1)
            | (leaf["digest"] < _SECTION_BOUNDARY)
            | (index + 1 == F.size(leaves)),
            index + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        return _build_parent(
            "section", transform(sequence(start, end - 1), lambda index: leaves[index])
        )

    return let(
        array_compact(transform(leaves, get_section_end)),
        lambda ends: transform(
            ends,
            lambda end, index: build_section(
                coalesce(get(ends, index - 1), lit(0)), end
            ),
        ),
    )


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of the full text using built-in functions. A null or empty text has one empty paragraph.

    Every node has a SHA-256 ``digest`` and a ``size``: its length in code points, plus one per paragraph terminator.
    The root's ``children`` are sections, and each section's ``children`` are paragraphs.
    """
    return _build_parent(
        "document",
        let(transform(split(sanitize_text(text), "\n"), _build_leaf), _build_sections),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root digest) and ``tree`` (for diffing against later versions).

    Returns one row per input row, including duplicates and rows with a null ``doc_id``.
    """
    trees = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", col("tree.digest").alias("fingerprint"), "tree")


def _iter_children(nodes: Iterable[tuple[int, dict]]) -> Iterator[tuple[int, dict]]:
    """Yield the children of the given nodes. Both input and output are ``(start offset, node)`` pairs."""
    for start, node in nodes:
        for child in node["children"]:
            yield start, child
            start += child["size"]


def _find_unmatched_nodes(
    nodes: list[tuple[int, dict]], other_nodes: list[tuple[int, dict]]
) -> list[tuple[int, dict]]:
    """Return the multiset difference of ``nodes`` and ``other_nodes``, comparing by digest."""
    remaining_counts = Counter(node["digest"] for _, node in other_nodes)
    unmatched = []
    for start, node in nodes:
        remaining_counts[node["digest"]] -= 1
        if remaining_counts[node["digest"]] < 0:
            unmatched.append((start, node))
    return unmatched


def _merge_leaf_spans(leaves: Iterable[tuple[int, dict]]) -> list[dict]:
    spans = []
    for start, leaf in leaves:
        if not spans or spans[-1]["end"] + 1 < start:
            spans.append({"start": start})
        spans[-1]["end"] = start + leaf["size"] - 1
    return spans


def _diff_trees(old: dict | None, new: dict | None) -> dict | None:
    if old is None or new is None:
        return None
    removed, added = [(0, old)], [(0, new)]
    for _ in ("sections", "paragraphs"):
        removed, added = list(
            _iter_children(_find_unmatched_nodes(removed, added))
        ), list(_iter_children(_find_unmatched_nodes(added, removed)))
    removed, added = _find_unmatched_nodes(removed, added), _find_unmatched_nodes(
        added, removed
    )
    changed_size = sum(leaf["size"] for _, leaf in removed + added)
    return {
        "likeness": 1 - changed_size / (old["size"] + new["size"]),
        "removed": _merge_leaf_spans(removed),
        "added": _merge_leaf_spans(added),
    }


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees by traversing the subtrees that differ, without the texts. Returns null if either tree is null.

    ``removed`` and ``added`` are spans of consecutive paragraphs found only in the old or the new text, as code point
    offsets from ``start`` to ``end`` (exclusive). ``likeness`` is the fraction of both texts that is unchanged, from 0
    to 1. Moving a paragraph is not an edit. If one text has extra copies of a paragraph, the later ones are reported.
    """
    result_type = pa.struct(ddl_to_arrow_schema(_DIFF_SCHEMA))

    @arrow_udf(_DIFF_SCHEMA)
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [_diff_trees(a.as_py(), b.as_py()) for a, b in zip(old_trees, new_trees)],
            result_type,
        )

    return compare(old, new)
