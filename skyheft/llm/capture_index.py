"""Build an index of all captures in a set of WARC archives, sorted by URL key and timestamp.

Each task sorts its captures and writes them as a sorted run. Spark then range-partitions the runs, and each
partition merges its run slices with a loser tree (Knuth, volume 3, section 5.4.1). Partitioning uses the full
sort key, so the history of a frequently captured URL is spread across several partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    when,
)
from pyspark.sql.types import StructType

from skyheft.llm.expressions import ascii_lower
from skyheft.operators.joins import broadcast_if_small
from skyheft.sources.scratch import materialize

_BUFFER_ROWS = 256
_OUTPUT_ROWS = 8192


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts by site: ``http://www.Example.org:80/a?b=1#c`` becomes ``org,example)/a?b=1``.

    The scheme, user info, ``www``, default port and fragment are dropped, and query parameters are sorted.
    Non-URL text is only lowercased.
    """
    lower_url = ascii_lower(url)
    pattern = r"://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::(?:80|443)?|(:\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
    host, port, path, query = (
        regexp_extract(lower_url, pattern, group) for group in (1, 2, 3, 4)
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )
    return when(url.contains("://"), key).otherwise(coalesce(lower_url, lit("")))


def write_sorted_runs(records_df: DataFrame) -> DataFrame:
    """Materialize the captures from ``warc.read_archives`` without payloads, as one sorted ``run`` per partition."""
    captures_df = records_df.withColumns(
        {
            "url_key": url_key(col("url")),
            "timestamp": regexp_replace("date", r"\D", ""),
            "payload_bytes": length("payload").cast("long"),
        }
    ).drop("payload", "date")
    sorted_df = captures_df.sortWithinPartitions(_sort_key())
    runs_df = sorted_df.withColumns(
        {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    return materialize(runs_df, "capture-runs")


def _sort_key() -> Column:
    # Archived URLs are percent-encoded, so the space separator sorts before any URL character.
    return concat_ws(" ", "url_key", "timestamp", "record_id", "archive", "offset")


def merge_runs(runs_df: DataFrame, captures_per_shard: int = 200_000) -> DataFrame:
    """Merge the runs into globally sorted, consecutive ``shard`` files, each with a zero-based ``position``.

    Ties on URL and timestamp are broken by record id, and duplicates are preserved.
    """
    n_shards = max(
        math.ceil(runs_df.count() / captures_per_shard),
        runs_df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = runs_df.withColumn("key", _sort_key()).repartitionByRange(
        n_shards, "key"
    )
    schema = StructType(runs_df.drop("run", "place").schema.fields).add(
        "position", "long"
    )
    merged_df = partitioned_df.sortWithinPartitions("run", "place").mapInArrow(
        _merge_slices, schema
    )
    return materialize(
        merged_df.withColumn("shard", spark_partition_id()), "capture-index"
    )


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    slices = pa.concat_batches(batches)
    batches.clear()
    captures = slices.drop_columns(["run", "place", "key"])

    def iter_entries(start: int, end: int) -> Iterator[tuple[str, int]]:
        for chunk_start in range(start, end, _BUFFER_ROWS):
            chunk_end = min(chunk_start + _BUFFER_ROWS, end)
            yield from zip(
                slices["key"][chunk_start:chunk_end].to_pylist(),
                range(chunk_start, chunk_end),
                strict=True,
            )

    run_bounds = np.flatnonzero(
        np.diff(slices["run"].to_numpy(), prepend=-1, append=-1)
    ).tolist()
    rows = (
        row
        for _, row in loser_tree_merge(
            [iter_entries(start, end) for start, end in pairwise(run_bounds)]
        )
    )
    for batch_index, batch_rows in enumerate(batched(rows, _OUTPUT_ROWS)):
        positions = pa.array(batch_index * _OUTPUT_ROWS + np.arange(len(batch_rows)))
        yield captures.take(list(batch_rows)).append_column("position", positions)


def loser_tree_merge[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a stable k-way merge of sorted runs, with one comparison per item per tree level.

    Each internal node stores the run that lost the comparison at that node. The winning run's next item is
    compared only against the nodes on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def read_next(run_id: int) -> tuple:
        for item in iterators[run_id]:
            return False, item, run_id
        return True, None, run_id

    winners = [None] * k + [read_next(run_id) for run_id in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_id = winners[1] if k else (True, None, 0)
    while not exhausted:
        yield item
        winner = read_next(run_id)
        node = (k + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_id = winner


def build_capture_histories(index_df: DataFrame) -> DataFrame:
    """Number the merged captures and resolve revisit records.

    Adds a zero-based global ``rank``, the URL key's ``n_captures`` and a one-based ``capture_number`` within that key.
    Revisits also get the original response's page id as ``refers_to``, and inherit its ``payload_bytes``.
    """
    shard_sizes = sorted(index_df.groupBy("shard").count().collect())
    shard_offsets = zip(
        (shard for shard, _ in shard_sizes),
        accumulate((size for _, size in shard_sizes), initial=0),
    )
    offsets_df = broadcast(
        index_df.sparkSession.createDataFrame(
            list(shard_offsets), "shard int, first long"
        )
    )
    ranked_df = (
        index_df.join(offsets_df, "shard")
        .withColumn("rank", col("first") + col("position"))
        .drop("first")
    )

    histories_df = ranked_df.groupBy("url_key").agg(
        F.min("rank").alias("first"), count("*").alias("n_captures")
    )
    recaptured_df = broadcast_if_small(
        materialize(histories_df.filter("n_captures > 1"), "histories")
    )
    responses_df = index_df.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes AS full_bytes",
    )
    revisited_df = responses_df.join(
        index_df.select("original_id").dropna().distinct(), "original_id", "left_semi"
    )
    originals_df = broadcast_if_small(materialize(revisited_df.distinct(), "originals"))
    history_columns = {
        "capture_number": col("rank") - coalesce("first", "rank") + 1,
        "n_captures": coalesce("n_captures", lit(1)),
        "payload_bytes": coalesce("payload_bytes", "full_bytes"),
        "refers_to": when(col("record_type") == "revisit", col("refers_to")),
    }
    # Responses use their own record id as the join key, since null keys would all land in one skewed partition.
    keyed_df = ranked_df.join(recaptured_df, "url_key", "left").withColumn(
        "source", coalesce("original_id", "record_id")
    )
    joined_df = keyed_df.join(
        originals_df.withColumnRenamed("original_id", "source"), "source", "left"
    )
    return joined_df.withColumns(history_columns).drop("source", "first", "full_bytes")
