"""Exact substring deduplication using suffix arrays over bounded-size blocks.

The corpus is too large to index in one task, so identical `min_length`-byte windows are
co-located first:

1. Compute each window's *anchor* (its minimizer): the minimum hash of the n-grams inside it.
   Identical windows have the same anchor. Consecutive windows sharing an anchor form a *segment*.
2. Filter out segments whose anchor occurs only once, since they cannot contain a duplicate. This
   eliminates most of the text using hashes alone.
3. Deduplicate identical segments and keep a copy count, so exact copies cannot cause skew.
4. Pack complete anchor groups into blocks and index them with `bwt` to find repeated windows.
5. Recurse with longer n-grams on groups too large for a block, such as the boundaries of a widely
   quoted passage. In the final pass the n-gram is the whole window, so each group is a single
   distinct segment. No group is truncated or dropped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.bwt import MAX_BLOCK_BYTES, find_repeated_windows
from loglens.llm.hashing import rolling_hashes, sliding_minima
from loglens.llm.ragged import (
    Ragged,
    block_slices,
    byte_lengths,
    ranges,
    iter_with_memory_release,
    run_starts,
    make_struct_array,
)
from loglens.llm.tables import (
    content_key,
    evaluated_once,
    stored,
    materialize_result,
    aggregate_for_skew_join,
    as_text,
    with_lookup,
)
from loglens.schema import column

MIN_REPEAT_BYTES = 400
MAX_GROUP_BYTES = MAX_BLOCK_BYTES // 2

_HASHED_BYTES = 1 << 15
_SPANS = "array<struct<start long, end long>>"
_SEGMENT_LOCATION_SCHEMA = "key binary, copies long, start long, end long, anchor long, recurs boolean, digest binary"
_SEGMENT_DATA_SCHEMA = (
    "key binary, copies long, anchor long, crowded boolean, data binary"
)


def _find_anchor_runs(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return anchor run offsets, their anchors, and offsets of windows ending in their anchor."""
    run_offsets, anchors, tail_matches = [], [], []
    grams_per_window = window - gram + 1
    for chunk_start in range(0, len(data) - window + 1, _HASHED_BYTES):
        hashes = rolling_hashes(
            data[chunk_start : chunk_start + _HASHED_BYTES + window - 1], gram
        )
        minima = sliding_minima(hashes, grams_per_window)
        run_indices = run_starts(minima)
        run_offsets.append(chunk_start + run_indices)
        anchors.append(minima[run_indices])
        tail_matches.append(
            chunk_start + np.flatnonzero(hashes[grams_per_window - 1 :] == minima)
        )
    run_offsets, anchors, tail_matches = map(
        np.concatenate, (run_offsets, anchors, tail_matches)
    )
    run_indices = run_starts(anchors)
    return run_offsets[run_indices], anchors[run_indices], tail_matches


def _split_segments(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        texts = Ragged.of_bytes(batch["data"])
        if len(texts.values) < window:
            continue
        run_offsets, anchors, tail_matches = _find_anchor_runs(
            texts.values, window, gram
        )
        starts = np.union1d(run_offsets, texts.starts[texts.lengths > 0])
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        next_starts = np.append(starts[1:], len(texts.values))
        stops = np.minimum(next_starts, texts.offsets[rows + 1] - window + 1)
        # Periodic text keeps the same anchor indefinitely, so split long runs into several segments.
        n_parts = np.maximum(stops - starts + window - 1, 0) // window
        starts = np.repeat(starts, n_parts) + window * ranges(
            np.zeros_like(starts), n_parts
        )
        rows = np.repeat(rows, n_parts)
        stops = np.minimum(np.repeat(stops, n_parts), starts + window)
        ends = stops + window - 1

        data, bounds = memoryview(texts.values), zip(starts.tolist(), ends.tolist())
        digests = [xxhash.xxh3_128_digest(data[start:end]) for start, end in bounds]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "copies": batch["copies"].take(rows),
                "start": starts - texts.offsets[rows],
                "end": ends - texts.offsets[rows],
                "anchor": anchors[
                    np.searchsorted(run_offsets, starts, "right") - 1
                ].view(np.int64),
                "recurs": tail_matches.searchsorted(starts + 1)
                < tail_matches.searchsorted(stops),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_candidate_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return all segment occurrences whose anchor repeats, across segments or within one."""
    split_fn = partial(_split_segments, window=window, gram=gram)
    segments = stored(texts.mapInArrow(split_fn, _SEGMENT_LOCATION_SCHEMA))
    may_repeat = (F.sum("copies") > 1) | F.bool_or("recurs")
    shared_anchors = aggregate_for_skew_join(
        segments, "anchor", may_repeat.alias("shared")
    ).where("shared")
    return segments.drop("recurs").join(shared_anchors, "anchor", "left_semi")


def _slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for block in block_slices(byte_lengths(batch["data"])):
            texts = Ragged.of_bytes(batch["data"][block])
            segment_lists = batch["wanted"][block]
            segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
            text_offsets = np.repeat(texts.starts, segment_lists.value_lengths())
            starts, ends = (
                text_offsets + segments[field].to_numpy() for field in ("start", "end")
            )
            bounds = zip(starts.tolist(), ends.tolist())
            data = texts.values.tobytes()
            segment_data = pa.array(
                [data[start:end] for start, end in bounds], pa.binary()
            )
            yield segments.drop_columns(["start", "end"]).append_column(
                "data", segment_data
            )


def _deduplicate_segments(
    candidates: DataFrame, texts: DataFrame, max_group_bytes: int
) -> DataFrame:
    """Return distinct segments and their bytes, keyed by digest. `crowded` flags oversized groups."""
    distinct_df = stored(
        candidates.groupBy("anchor", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start", "end")).alias("first"),
        )
        .select("anchor", "digest", "copies", "first.*")
    )
    is_oversized = (F.sum(F.col("end") - F.col("start")) > max_group_bytes) & (
        F.count("*") > 1
    )
    segment = F.struct(
        F.col("digest").alias("key"), "copies", "anchor", "crowded", "start", "end"
    )
    return (
        distinct_df.join(
            aggregate_for_skew_join(
                distinct_df, "anchor", is_oversized.alias("crowded")
            ),
            "anchor",
        )
        .groupBy("key")
        .agg(F.collect_list(segment).alias("wanted"))
        .join(texts.select("key", "data").dropDuplicates(["key"]), "key")
        .mapInArrow(_slice_segments, _SEGMENT_DATA_SCHEMA)
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into blocks, without splitting any anchor group."""
    pending = None
    for batch in iter_with_memory_release(batches):
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        group_offsets = np.append(run_starts(batch["anchor"].to_numpy()), len(batch))
        *full_blocks, last_block = block_slices(
            Ragged.of_bytes(batch["data"]).joined(group_offsets).lengths
        )
        for block in full_blocks:
            yield batch[group_offsets[block.start] : group_offsets[block.stop]]
        pending = batch[group_offsets[last_block.start] :]
    if pending is not None:
        yield pending


def _index_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_anchor(batches):
        segments = Ragged.of_bytes(block["data"])
        positions = find_repeated_windows(segments, block["copies"].to_numpy(), window)
        rows = np.searchsorted(segments.offsets, positions, "right") - 1
        runs = run_starts(rows, positions - np.arange(len(positions)))
        starts = positions[runs] - segments.offsets[rows[runs]]
        ends = starts + np.diff(runs, append=len(positions)) + window - 1
        yield pa.record_batch(
            {"key": block["key"].take(rows[runs]), "start": starts, "end": ends}
        )


def _find_repeated_spans(
    texts: DataFrame, window: int, gram_sizes: list[int], max_group_bytes: int
) -> DataFrame:
    """Return spans covering all repeated bytes in a DataFrame of `key`, `data` and `copies`."""
    spark = texts.sparkSession
    candidates = materialize_result(
        spark, lambda: _find_candidate_segments(texts, window, gram_sizes[0])
    )
    segments = stored(_deduplicate_segments(candidates, texts, max_group_bytes))
    is_deferred = F.col("crowded") & F.lit(len(gram_sizes) > 1)
    spans = (
        segments.where(~is_deferred)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_index_blocks, window=window), "key binary, start long, end long"
        )
    )
    spans = stored(spans)
    deferred_df = segments.where(is_deferred).select("key", "data", "copies")
    if not deferred_df.isEmpty():
        spans = spans.union(
            _find_repeated_spans(deferred_df, window, gram_sizes[1:], max_group_bytes)
        )
    base = F.col("base")
    return (
        candidates.select("key", "digest", F.col("start").alias("base"))
        .join(spans.withColumnRenamed("key", "digest"), "digest")
        .select(
            "key",
            (base + F.col("start")).alias("start"),
            (base + F.col("end")).alias("end"),
        )
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans in each row. The spans must already be sorted."""
    flat_spans = spans.flatten()
    bases = np.repeat(np.arange(len(spans)) << 32, spans.value_lengths())
    starts = bases + flat_spans.field("start").to_numpy()
    ends = np.maximum.accumulate(bases + flat_spans.field("end").to_numpy())
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    merged = make_struct_array(
        start=(starts - bases)[is_new_span],
        end=(ends - bases)[np.roll(is_new_span, -1)],
    )
    offsets = np.searchsorted(bases[is_new_span] >> 32, np.arange(len(spans) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), merged)


def _remaining_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts, spans):
        data = text.as_py()
        bounds = [
            0,
            *(
                span[field]
                for span in removed_spans.as_py()
                for field in ("start", "end")
            ),
            None,
        ]
        yield [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remaining_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _remaining_parts(texts, spans)], pa.binary()
    )


def _remaining_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = _remaining_parts(texts, spans)
    joined = [
        "".join(part.decode(errors="ignore") for part in parts).encode()
        for parts in rows
    ]
    return pa.array(joined, pa.string())


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_repeats(
    docs: DataFrame,
    text_column: str = "text",
    min_length: int = MIN_REPEAT_BYTES,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `min_length`-byte substring that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross a document boundary.
    Matches are found in the original input and all occurrences are removed, so duplicate rows lose
    their text in every copy. `max_group_bytes` affects only how the work is partitioned, never
    the result.

    Returns every input row with `n_bytes`, `n_removed`, `removed_spans` (sorted, maximal byte
    ranges) and `kept_bytes`, overwriting any input columns with those names. The text column is
    replaced by the remaining bytes, dropping any character split by a span boundary. Null text is
    treated as empty and stays null.
    """
    if not 0 < min_length <= MAX_GROUP_BYTES // 4 or max_group_bytes > MAX_GROUP_BYTES:
        raise ValueError(
            f"A few windows, and a whole group, must fit in {MAX_GROUP_BYTES} bytes"
        )
    gram_sizes = sorted(
        {min_length - margin for margin in (min_length * 5 // 6, min_length // 10, 0)}
    )
    key = content_key(as_text(text_column))
    data = as_text(text_column).cast("binary")

    def compute_removed_spans() -> DataFrame:
        texts = docs.select(key, data, F.lit(1).cast("long")).toDF(
            "key", "data", "copies"
        )
        spans = _find_repeated_spans(texts, min_length, gram_sizes, max_group_bytes)
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        spans_by_key = spans.groupBy("key").agg(sorted_spans.alias("value"))
        return spans_by_key.withColumn(
            "value", F.arrow_udf(_merge_spans, _SPANS)("value")
        )

    joined_df, spans_column = with_lookup(
        docs, key, materialize_result(docs.sparkSession, compute_removed_spans)
    )
    spans = F.coalesce(spans_column, F.array().cast(_SPANS))
    text = evaluated_once(F.arrow_udf(_remaining_text, "string"))(data, spans)
    output_columns = {
        text_column: F.when(column(text_column).isNotNull(), text),
        "n_bytes": F.length(data).cast("long"),
        "n_removed": _total_length(spans),
        "removed_spans": spans,
        "kept_bytes": F.arrow_udf(_remaining_bytes, "binary")(data, spans),
    }
    return joined_df.withColumns(output_columns).drop(spans_column)
