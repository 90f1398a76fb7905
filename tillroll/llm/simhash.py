"""Near-duplicate detection with SimHash (Charikar 2002), using a self-join of binary tries over the fingerprints.

A single trie cannot be partitioned, because near its root all nodes are within the distance threshold of each other.
However, when split into ``d + k`` bit blocks, two fingerprints at Hamming distance ``d`` match in at least ``k`` blocks.
One trie is therefore built per combination of ``k`` blocks, with those blocks as an exact-match prefix. The subtries
below the prefix are independent: Spark distributes them, and tasks traverse their node pairs with the full distance
budget. No matching pair is missed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.functions.columns import collection_literal
from tillroll.llm.columns import salt_column, sanitize_text
from tillroll.llm.components import connected_components
from tillroll.llm.trie import PatriciaForest
from tillroll.llm.workers import transform_values
from tillroll.session import get_cluster_parallelism
from tillroll.sources.scratch import materialize

FINGERPRINT_BITS = 64

_HASHES_PER_BATCH = 2**14
_MEAN_LEAVES = 2048
_LEAVES_PER_WALK = 2**16
_TRAVERSAL_KEY_COLUMNS = ("mask", "top", "low_part", "high_part")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash parameters. ``max_leaves`` limits the trie size within a task and does not affect the results."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    max_leaves: int = 32_768

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash fingerprint of ``text`` as a signed long.

        A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. Words are split
        on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint32
            )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def compute_fingerprints(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of the full text, which is 0 if the text is null or has no words."""
    texts_df = docs_df.select(
        "doc_id", sanitize_text("text").cast("binary").alias("text")
    )
    return transform_values(
        texts_df, lambda text: (config.fingerprint(text),), "fingerprint long"
    )


def build_prefix_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return each trie's prefix mask as a signed long. Larger inputs get longer prefixes to keep subtries small."""
    min_prefix_fraction = (
        math.log2(max(n_fingerprints / _MEAN_LEAVES, 1)) / FINGERPRINT_BITS
    )
    n_prefix_blocks = next(
        k
        for k in range(1, FINGERPRINT_BITS)
        if k / (max_distance + k) >= min_prefix_fraction
    )
    blocks = [
        sum(1 << bit for bit in bits.tolist())
        for bits in np.array_split(
            range(FINGERPRINT_BITS), max_distance + n_prefix_blocks
        )
    ]
    return (
        np.array(
            [
                sum(prefix_blocks)
                for prefix_blocks in combinations(blocks, n_prefix_blocks)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _leaves(fingerprints_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return one row per fingerprint and traversal it belongs to.

    An oversized subtrie is hash-partitioned into parts. Each part is joined with itself and with every other part.
    """
    masks = collection_literal(
        build_prefix_masks(fingerprints_df.count(), config.max_distance), "array<long>"
    )
    prefixed_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    prefixed_df = prefixed_df.withColumn(
        "top", col("fingerprint").bitwiseAND(col("mask"))
    )
    part_counts_df = prefixed_df.groupBy("mask", "top").agg(
        ceil(count("*") / config.max_leaves).alias("n_parts")
    )
    oversized_df = materialize(part_counts_df.filter(col("n_parts") > 1))
    n_parts = coalesce("n_parts", lit(1))
    part_pairs_df = prefixed_df.join(oversized_df, ["mask", "top"], "left").select(
        "*",
        pmod(xxhash64("fingerprint"), n_parts).alias("part"),
        explode(sequence(lit(0), n_parts - 1)).alias("partner"),
    )
    pair_columns = {
        "low_part": least("part", "partner"),
        "high_part": greatest("part", "partner"),
    }
    return part_pairs_df.withColumns(pair_columns).select(
        *_TRAVERSAL_KEY_COLUMNS, "part", "fingerprint"
    )


def _mark_group_starts(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first matrix column and each column that differs from the previous one."""
    return np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])


def _rebatch_by_traversal(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted leaves as matrices with one column per leaf, split only at traversal boundaries."""
    buffer = np.empty((len(_TRAVERSAL_KEY_COLUMNS) + 2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.array([column.to_numpy() for column in batch.columns])]
        )
        if buffer.shape[1] >= _LEAVES_PER_WALK and (
            boundary := np.flatnonzero(
                _mark_group_starts(buffer[: len(_TRAVERSAL_KEY_COLUMNS)])
            )[-1]
        ):
            yield buffer[:, :boundary]
            buffer = buffer[:, boundary:]
    if buffer.size:
        yield buffer


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges spanning each traversal's components: at most one per leaf, regardless of how many pairs match."""
    for leaves in _rebatch_by_traversal(batches):
        *_, low_part, high_part, _, keys = leaves
        starts = _mark_group_starts(leaves[:-1])
        forest = PatriciaForest(keys.view(np.uint64), starts)
        # Two leaves of a trie diverge at exactly one branch node, so seed its self-join with each branch node's children.
        branch_nodes = forest.forks[
            (low_part == high_part)[forest.first_leaf[forest.forks]]
        ]
        # Seed a join between two parts with their roots.
        second_trie_indices = np.flatnonzero(
            ~_mark_group_starts(leaves[: len(_TRAVERSAL_KEY_COLUMNS)])[starts]
        )
        a = np.concatenate(
            [forest.left[branch_nodes], forest.roots[second_trie_indices - 1]]
        )
        b = np.concatenate(
            [forest.right[branch_nodes], forest.roots[second_trie_indices]]
        )
        representatives = keys[forest.link(a, b, budget)]
        yield pa.record_batch(
            {
                "a": representatives[representatives != keys],
                "b": keys[representatives != keys],
            }
        )


def find_hamming_components(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each ``fingerprint`` that has a near match, with a representative fingerprint as its ``component``.

    The input fingerprints must be distinct and materialized.
    """
    leaves_df = _leaves(fingerprints_df, config)
    sorted_df = leaves_df.repartition(
        get_cluster_parallelism(leaves_df.sparkSession), *_TRAVERSAL_KEY_COLUMNS
    ).sortWithinPartitions(*leaves_df.columns)
    edges_df = sorted_df.mapInArrow(
        partial(_find_spanning_edges, budget=config.max_distance), "a long, b long"
    )
    return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def find_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among transitively matching documents.

    Texts without words share fingerprint 0 and are matched like any other. Every input row produces an output row,
    including duplicates. Rows with a null ``doc_id`` are also matched, but ``component_id`` is null only if the
    component has no other id.
    """
    fingerprints_df = materialize(
        compute_fingerprints(docs_df, config).select(
            "*", salt_column(docs_df.sparkSession, "doc_id")
        )
    )
    # Deduplicate fingerprints before building the tries, and join the results back on a salted key to avoid skew.
    salted_df = materialize(
        fingerprints_df.groupBy("fingerprint", "salt").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    components_df = find_hamming_components(
        materialize(salted_df.select("fingerprint").distinct()), config
    )
    labeled_df = salted_df.join(components_df, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    labeled_df = materialize(labeled_df)
    component_ids_df = materialize(
        labeled_df.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    lookup_df = labeled_df.join(component_ids_df, "component").select(
        "fingerprint", "salt", "component_id"
    )
    return fingerprints_df.join(lookup_df, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each component, preserving all columns.

    Ties are broken by a hash of the text. Exact duplicates are reduced to one row.
    """
    doc_id = docs_df["doc_id"]
    row_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(docs_df["text"]).alias("text_hash"),
    )
    components_df = find_near_duplicates(
        docs_df.select(row_key.alias("doc_id"), "text"), config
    )
    representatives_df = components_df.filter(
        col("doc_id") == col("component_id")
    ).select(col("doc_id").alias("identity"))
    # Match the materialized key's exact type so the window reuses the join's partitioning and texts are shuffled once.
    row_key = row_key.cast(representatives_df.schema["identity"].dataType)
    matched_df = docs_df.select(
        row_key.alias("identity"), struct("*").alias("row")
    ).join(representatives_df, "identity", "left_semi")
    tiebreaker = to_json(col("row").dropFields("text"))
    ranked_df = matched_df.withColumn(
        "copy_no", row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    )
    return ranked_df.filter(col("copy_no") == 1).select("row.*")
