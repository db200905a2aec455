"""Assemble multiline CSV records in parallel across input splits.

A quoted cell may contain line breaks, so a task cannot tell whether its split starts inside one.
The first pass summarizes each split for both possible initial quote states. Those summaries
determine each split's actual initial state, and the second pass then assembles records locally.
Only records that span a split boundary are shuffled.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    left,
    length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stallworks.operators.sizes import estimate_input_bytes
from stallworks.session import configure
from stallworks.sources.csv_format import ends_inside_quotes

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An input split, identified by its file and starting byte offset.
Split = tuple[str, int]


class _SplitBoundaries(NamedTuple):
    """A split's first record number, and whether its first and last records span other splits."""

    first_number: int = 0
    begins_inside: bool = False
    runs_on: bool = False


def read_records(text_df: DataFrame, file_id: Column | None = None) -> DataFrame:
    """Assemble LF-delimited lines into rows of `file`, `record_no` (0-based) and `record_text`.

    `file_id` must be unique per file and defaults to a short hash of the path. A record's trailing
    carriage return is treated as part of the line ending and stripped.
    """
    line = col("value")
    lines = text_df.select(
        (F.hex(xxhash64("_metadata.file_path")) if file_id is None else file_id).alias(
            "file"
        ),
        col("_metadata.file_block_start").alias("block"),
        ends_inside_quotes(line).alias("opens"),
        ends_inside_quotes(line, begins_inside=True).alias("stays_open"),
        line,
    )
    boundaries = _collect_split_boundaries(lines) if _may_be_split(text_df) else {}
    spanning_offsets = {
        split[1]
        for split, bounds in boundaries.items()
        if bounds.begins_inside or bounds.runs_on
    }

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, split_batches in _group_by_split(batches):
            yield from _assemble_records(
                split,
                split_batches,
                boundaries[split] if boundaries else _SplitBoundaries(),
            )

    schema = "file string, block long, record_no long, text string, is_whole boolean"
    records = (
        lines.mapInArrow(assemble, schema).where("is_whole").drop("block", "is_whole")
    )
    if spanning_offsets:
        fragments = lines.where(col("block").isin(sorted(spanning_offsets))).mapInArrow(
            assemble, schema
        )
        sorted_fragments = sort_array(collect_list(struct("block", "text")))["text"]
        spanning_records = fragments.where("NOT is_whole").groupBy("file", "record_no")
        records = records.union(
            spanning_records.agg(array_join(sorted_fragments, "\n"))
        )
    text = col("text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records.select("file", "record_no", stripped_text.alias("record_text"))


def _may_be_split(text_df: DataFrame) -> bool:
    conf = text_df.sparkSession._jconf
    min_split_bytes = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    return estimate_input_bytes(text_df) > min_split_bytes


def _collect_split_boundaries(lines: DataFrame) -> dict[Split, _SplitBoundaries]:
    """Resolve the record boundaries of each split on the driver.

    Collects one small row per split, which is less than Spark already holds to plan the scan.
    """

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block), split_batches in _group_by_split(batches):
            in_quotes, record_counts = [False, True], [0, 0]
            for batch, state in (
                (batch, state) for batch in split_batches for state in (0, 1)
            ):
                is_open = _compute_open_quote_mask(batch, in_quotes[state])
                in_quotes[state], record_counts[state] = (
                    bool(is_open[-1]),
                    record_counts[state] + (~is_open).sum(),
                )
            summary = {
                "file": file,
                "block": block,
                "inside": in_quotes,
                "ended": record_counts,
            }
            yield pa.RecordBatch.from_pylist([summary])

    configure(lines.sparkSession)
    schema = "file string, block long, inside array<boolean>, ended array<long>"
    summaries = sorted(
        lines.drop("value").mapInArrow(summarize_splits, schema).collect()
    )
    boundaries, in_quotes, record_no = {}, False, 0
    for split, next_split in itertools.zip_longest(summaries, summaries[1:]):
        is_same_file = next_split is not None and next_split.file == split.file
        spans_next_split = split.inside[in_quotes] and is_same_file
        boundaries[split.file, split.block] = _SplitBoundaries(
            record_no, in_quotes, spans_next_split
        )
        in_quotes, record_no = spans_next_split, (
            record_no + split.ended[in_quotes] if is_same_file else 0
        )
    return boundaries


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator]]:
    """Yield each split that a task reads, with its batches of lines in order."""

    def slice_batches() -> Iterator[tuple[Split, pa.RecordBatch]]:
        for batch in filter(len, batches):
            file, block = batch["file"], batch["block"]
            is_new_split = pc.or_(
                pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1])
            )
            offsets = [
                0,
                *(pc.indices_nonzero(is_new_split).to_numpy() + 1).tolist(),
                len(batch),
            ]
            for start, end in itertools.pairwise(offsets):
                yield (file[start].as_py(), block[start].as_py()), batch[start:end]

    for split, group in itertools.groupby(slice_batches(), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _compute_open_quote_mask(lines: pa.RecordBatch, begins_inside: bool) -> np.ndarray:
    """Return a boolean mask of the lines that end inside a quoted cell.

    Each line is evaluated as starting both outside and inside quotes. If the results agree, the
    line resets the quote state regardless of earlier lines. From the latest reset onward, every
    line that would open a quoted cell toggles the state.
    """
    opens = np.asarray(lines["opens"])
    stays_open = np.asarray(lines["stays_open"])
    toggle_count = np.cumsum(opens) + begins_inside
    count_at_reset = np.maximum.accumulate(
        np.where(opens == stays_open, toggle_count - opens, 0)
    )
    return (toggle_count - count_at_reset) % 2 == 1


def _assemble_records(
    split: Split, batches: Iterator[pa.RecordBatch], bounds: _SplitBoundaries
) -> Iterator[pa.RecordBatch]:
    """Assemble one split's lines into records. The first and last records may be partial."""

    def build_batch(
        lines: list[pa.Array], end_offsets: np.ndarray, is_terminated: bool
    ) -> pa.RecordBatch:
        grouped = pa.ListArray.from_arrays(
            np.append(0, end_offsets), pa.concat_arrays(lines)
        )
        record_numbers = record_no + np.arange(len(end_offsets))
        return pa.record_batch(
            {
                "file": pa.repeat(split[0], len(end_offsets)),
                "block": pa.repeat(split[1], len(end_offsets)),
                "record_no": record_numbers,
                "text": pc.binary_join(grouped, pa.scalar("\n", lines[0].type)),
                "is_whole": (
                    record_numbers >= bounds.first_number + bounds.begins_inside
                )
                & is_terminated,
            }
        )

    in_quotes, record_no, buffered = bounds.begins_inside, bounds.first_number, []
    for batch in batches:
        is_open, lines = _compute_open_quote_mask(batch, in_quotes), batch["value"]
        in_quotes, end_offsets = is_open[-1], np.flatnonzero(~is_open) + 1
        if len(end_offsets):
            yield build_batch(
                [*buffered, lines], end_offsets + sum(map(len, buffered)), True
            )
            record_no, buffered, lines = (
                record_no + len(end_offsets),
                [],
                lines[end_offsets[-1] :],
            )
        if len(lines):
            buffered.append(lines)
    if buffered:
        yield build_batch(
            buffered, np.array([sum(map(len, buffered))]), not bounds.runs_on
        )
