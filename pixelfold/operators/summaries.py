"""Aggregate a vector column into a mergeable summary in a single pass, without shuffling the input rows.

Each task converts its batches to matrices and reduces them to one partial summary. The partial summaries are then
combined by tree aggregation, so no task receives more than ``FAN_IN`` of them, however many tasks scan the table.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import arrow_schema, to_batches, to_matrix, to_arrow_table
from pixelfold.sources.tables import materialize

Summary = TypeVar("Summary")
Describe = Callable[[np.ndarray], Summary]
Merge = Callable[[Sequence[Summary]], Summary]
# Maps the record batches of one partition to (key, summary) pairs.
DescribeTask = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[Any, Summary]]]

FAN_IN = 16
FAN_IN_WITHIN_TASK = 8
# Summaries that expose ``nbytes`` are merged early once a task's buffer exceeds this size.
MAX_BUFFERED_BYTES = 16 * 2**20
# Up to this many summaries are collected directly to the driver, which avoids a shuffle for small tables.
MAX_FETCHED = 8
# A summary can take megabytes, so on large tables each task reads several partitions and emits a single summary.
PARTITIONS_PER_TASK = 8


@dataclass(frozen=True)
class Report:
    """Output format of a summary. ``columns`` converts it to the input of :func:`pixelfold.batches.to_arrow_table`."""

    schema: str
    columns: Callable[[Any], dict]


def _merge_all(summaries: Sequence[Summary], merge: Merge) -> Summary | None:
    return merge(summaries) if len(summaries) > 1 else next(iter(summaries), None)


def _tree_merge(summaries: Iterable[Summary], merge: Merge) -> Summary | None:
    """Merge summaries in a balanced tree, so accumulated error grows only logarithmically with their count.

    Large summaries are merged before their level is full, which keeps memory usage independent of their count.
    """
    levels: list[list[Summary]] = []
    for summary in summaries:
        for level in levels:
            level.append(summary)
            if len(level) < FAN_IN_WITHIN_TASK:
                break
            summary = merge(level)
            level.clear()
        else:
            levels.append([summary])
        del summary
        if (
            sum(getattr(buffered, "nbytes", 0) for buffered in itertools.chain(*levels))
            > MAX_BUFFERED_BYTES
        ):
            levels[0][:] = [_merge_all(list(itertools.chain(*levels)), merge)]
            del levels[1:]
    return _merge_all(list(itertools.chain(*levels)), merge)


def _merge_states(states: pa.Array | pa.ChunkedArray, merge: Merge) -> Summary | None:
    merged = _tree_merge((pickle.loads(state.as_buffer()) for state in states), merge)
    runtime.release_memory()
    return merged


def _describe_all(
    batches: Iterable[pa.Array], describe: Describe, merge: Merge
) -> Summary | None:
    return _tree_merge(
        (describe(to_matrix(vectors)) for vectors in filter(len, batches)), merge
    )


def _aggregate_states(
    df: DataFrame,
    key_type: str,
    describe_task: DescribeTask,
    merge: Merge,
    max_states: int,
) -> DataFrame:
    """Return ``key`` and pickled ``state`` rows, tree-aggregated to at most ``max_states`` rows per key.

    If the input has a ``key`` column, each partition is sorted by it first.
    """
    ddl = f"key {key_type}, state binary"
    schema = arrow_schema(ddl)

    def build_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            (
                {"key": key, "state": pickle.dumps(state)}
                for key, state in describe_task(batches)
            ),
            schema,
        )

    def merge_states(group: pa.Array) -> bytes:
        return pickle.dumps(_merge_states(group, merge))

    n_branches = runtime.coalesced_task_count(df, PARTITIONS_PER_TASK)
    df = df.coalesce(n_branches)
    states_df = runtime.map_batches(
        df.sortWithinPartitions("key") if "key" in df.columns else df, build_states, ddl
    )
    states_df = states_df.withColumn("branch", F.spark_partition_id())
    while n_branches > max_states:
        merged = F.arrow_udf(merge_states, "binary")("state")
        states_df = states_df.groupBy(
            "key", F.floor(F.col("branch") / FAN_IN).alias("branch")
        ).agg(merged.alias("state"))
        n_branches = math.ceil(n_branches / FAN_IN)
    return states_df.drop("branch")


def _build_reports(
    df: DataFrame,
    key_type: str,
    describe_task: DescribeTask,
    merge: Merge,
    report: Report,
) -> DataFrame:
    """Build the report rows for each ``key`` on the executors and materialise them to avoid recomputation."""
    ddl = f"key {key_type}, {report.schema}"
    schema = arrow_schema(ddl)

    def build_group_report(group: pa.Table) -> pa.Table:
        return to_arrow_table(
            {"key": group["key"][0].as_py()}
            | report.columns(_merge_states(group["state"], merge)),
            schema,
        )

    with runtime.default_settings(df.sparkSession):
        states_df = _aggregate_states(df, key_type, describe_task, merge, FAN_IN)
        return materialize(
            states_df.groupBy("key").applyInArrow(build_group_report, ddl), "summaries"
        )


def summarize(
    df: DataFrame, vector: str, describe: Describe, merge: Merge
) -> Summary | None:
    """Return the summary of all vectors, or None for empty input. ``df`` should be a scan of a materialised table."""

    def describe_task(batches: Iterator[pa.RecordBatch]) -> list[tuple[int, Summary]]:
        summary = _describe_all((batch[0] for batch in batches), describe, merge)
        return [] if summary is None else [(0, summary)]

    with runtime.default_settings(df.sparkSession):
        states_df = _aggregate_states(
            df.select(F.col(vector).alias("vector")),
            "int",
            describe_task,
            merge,
            MAX_FETCHED,
        )
        return _merge_states(states_df.toArrow()["state"], merge)


def sum_over_rows(
    df: DataFrame, vector: str, model: Any, terms_fn: Callable[[Any, np.ndarray], tuple]
) -> tuple | None:
    """Sum ``terms_fn(model, matrix)``, a tuple of numbers or arrays, over all batches as one iteration of a fit."""
    broadcast_model = runtime.broadcast(model)
    try:
        return summarize(
            df,
            vector,
            lambda matrix: terms_fn(broadcast_model.value, matrix),
            lambda partials: tuple(map(sum, zip(*partials))),
        )
    finally:
        broadcast_model.unpersist()


def summarize_groups(
    df: DataFrame,
    key: str,
    vector: str,
    describe: Describe,
    merge: Merge,
    report: Report,
) -> DataFrame:
    """Aggregate vectors by ``key`` and return each key with its report rows.

    Every task that reads part of a group aggregates that part, so a skewed key does not create a straggler.
    """

    def iter_key_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Any, pa.Array]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch["key"])
            bounds = itertools.pairwise([0, *encoded.run_ends.to_pylist()])
            for key_value, (start, stop) in zip(encoded.values.to_pylist(), bounds):
                yield key_value, batch["vector"][start:stop]

    def describe_task(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Any, Summary]]:
        for key_value, group in itertools.groupby(
            iter_key_runs(batches), key=lambda run: run[0]
        ):
            yield key_value, _describe_all(
                (vectors for _, vectors in group), describe, merge
            )

    keyed_df = df.select(key, vector).toDF("key", "vector")
    key_type = df.schema[key].dataType.simpleString()
    return _build_reports(
        keyed_df, key_type, describe_task, merge, report
    ).withColumnRenamed("key", key)


def summarize_dimensions(
    df: DataFrame,
    vector: str,
    describe: Describe,
    merge: Merge,
    split: Callable[[Summary], Iterable[tuple[int, Summary]]],
    report: Report,
) -> DataFrame:
    """Build the report for a summary whose dimensions are independent and can therefore be merged in parallel.

    ``split`` divides a summary into contiguous blocks of dimensions, each paired with its start index. The ``dim``
    values produced by ``report`` are relative to the block.
    """

    def describe_task(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[tuple[int, Summary]]:
        summary = _describe_all((batch[0] for batch in batches), describe, merge)
        return [] if summary is None else split(summary)

    reports_df = _build_reports(
        df.select(F.col(vector).alias("vector")), "int", describe_task, merge, report
    )
    return reports_df.withColumn("dim", F.col("key") + F.col("dim")).drop("key")
