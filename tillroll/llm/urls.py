"""URL filtering as a sort-merge range join, for rule lists of any size.

With its labels reversed, a host is a prefix of all its subdomains (``org.example.`` of ``org.example.www.``), and keys
that share a prefix form an interval in sort order. These intervals are either nested or disjoint, so rules and URLs are
sorted together and a sweep tracks the open intervals on a stack. The first sweep finds the rule hosts matching each
URL, and the second finds the longest matching rule path for each of those hosts.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    reverse,
    spark_partition_id,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tillroll.llm.columns import lower_ascii
from tillroll.sources.scratch import checkpoint_dataframe

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This character cannot appear in a host or a path.
_HOST_TERMINATOR = "#"


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _close_intervals(stack: list[tuple], key: str) -> None:
    """Pop the intervals that end before ``key`` from the stack."""
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()


def _sweep_intervals(batch: pa.RecordBatch, stack: list[tuple]) -> list[list]:
    """Scan sorted rows, updating ``stack`` in place, and return the values of the intervals covering each point."""
    matches = []
    for key, value in zip(batch["key"].to_pylist(), batch["value"].to_pylist()):
        _close_intervals(stack, key)
        if value is None:
            matches.append([open_value for _, open_value in stack])
        else:
            stack.append((key, value))
    return matches


def _compute_initial_stacks(merged_df: DataFrame) -> dict[int, list[tuple]]:
    """Return the intervals open at the start of each sorted partition, collecting only those open at each one's end."""

    def emit_open_intervals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stack, batch = [], None
        for batch in batches:
            _sweep_intervals(batch.filter(batch["value"].is_valid()), stack)
        if batch is not None:
            partition_id = batch["part"][-1].as_py()
            last_key = batch["key"][-1].as_py()
            _close_intervals(stack, last_key)
            rows = [
                {"part": partition_id, "key": key, "value": value}
                for key, value in [*stack, (last_key, None)]
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    keys_df = merged_df.select("part", "key", "value")
    stacks, stack = {}, []
    for row in keys_df.mapInArrow(emit_open_intervals, keys_df.schema).collect():
        partition_id, key, value = row.asDict(recursive=True).values()
        stacks.setdefault(partition_id, list(stack))
        _close_intervals(stack, key)
        if value is not None:
            stack.append((key, value))
    return stacks


def prefix_join(points_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return each ``point`` with the ``values`` of all prefixes matching its ``key``, shortest prefix first.

    ``prefixes_df`` must have distinct keys, each with a non-null ``value``. Points with a hot key are spread across
    partitions to avoid skew. Only one stack per partition is broadcast, and its depth is bounded by the key length.
    """
    combined_df = prefixes_df.select("key", "value").unionByName(
        points_df.select("key", "point"), allowMissingColumns=True
    )
    sort_keys = ["key", col("value").isNull()]
    sorted_df = combined_df.repartitionByRange(
        *sort_keys, xxhash64("point")
    ).sortWithinPartitions(*sort_keys)
    merged_df = checkpoint_dataframe(sorted_df.withColumn("part", spark_partition_id()))
    initial_stacks = points_df.sparkSession.sparkContext.broadcast(
        _compute_initial_stacks(merged_df)
    )

    def sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            stack = (
                list(initial_stacks.value[batch["part"][0].as_py()])
                if stack is None
                else stack
            )
            values = pa.array(
                _sweep_intervals(batch, stack), pa.list_(batch["value"].type)
            )
            yield pa.record_batch(
                {
                    "point": batch["point"].filter(batch["value"].is_null()),
                    "values": values,
                }
            )

    values_field = StructField("values", ArrayType(merged_df.schema["value"].dataType))
    return merged_df.mapInArrow(
        sweep_partition, StructType([merged_df.schema["point"], values_field])
    )


def _canonicalize_rules(rules_df: DataFrame) -> DataFrame:
    """Deduplicate rules by ``host_key`` and ``path``, adding a ``value`` struct whose maximum takes precedence."""
    verdict = col("verdict")
    invalid_verdict_error = raise_error(
        concat(lit(f"A rule's verdict must be {ALLOW} or {BLOCK}, not "), verdict)
    )
    normalized_df = rules_df.dropna(subset=["host", "verdict"]).select(
        lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK)
        .otherwise(invalid_verdict_error)
        .alias("blocks"),
    )
    rule_name = concat("host", "path")
    value = struct(
        length(rule_name).alias("length"),
        length("host").alias("host_length"),
        rule_name.alias("rule"),
        when(bool_or("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    return (
        normalized_df.groupBy("host", "path")
        .agg(value.alias("value"))
        .withColumn("host_key", _host_key(col("host")))
    )


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, the ``host`` and ``path`` of its ``url``, the best matching ``rule`` and the ``verdict``.

    ``rules_df`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to ``block``. A
    rule without a path matches every path, and one without a host or verdict is ignored. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    The host is the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. A URL that is null or
    lacks ``://`` has an empty host and path. Every input row produces an output row, including duplicates and null ids.
    """
    url = coalesce("url", lit(""))
    rules_df = _canonicalize_rules(rules_df)
    host = lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    page = struct("page_id", host.alias("host"), path.alias("path"))
    host_matches_df = prefix_join(
        pages_df.select(_host_key(host).alias("key"), page.alias("point")),
        rules_df.select(
            col("host_key").alias("key"), col("host_key").alias("value")
        ).distinct(),
    )

    # The sweep reads from a checkpoint, so the generated row ids are stable across task retries.
    numbered_df = host_matches_df.withColumn(
        "point", col("point").withField("row_no", monotonically_increasing_id())
    )
    page_hosts_df = numbered_df.select(
        "point", explode_outer("values").alias("host_key")
    )
    path_matches_df = prefix_join(
        page_hosts_df.select(
            concat_ws(_HOST_TERMINATOR, "host_key", "point.path").alias("key"), "point"
        ),
        rules_df.select(
            concat_ws(_HOST_TERMINATOR, "host_key", "path").alias("key"), "value"
        ),
    )

    best_match_df = path_matches_df.groupBy("point").agg(
        F.max(try_element_at("values", lit(-1))).alias("best")
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return best_match_df.select(
        "point.page_id", "point.host", "point.path", "best.rule", verdict
    )
