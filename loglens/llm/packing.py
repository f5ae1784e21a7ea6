"""Pack documents into fixed-capacity training sequences using bounded-space online best fit.

Pieces are hash-partitioned into evenly sized *lanes*, regardless of source or content. Each lane is
streamed through its own packer, which keeps a bounded number of sequences open. Within a lane,
pieces are grouped into *waves*, each sorted by descending length so that short pieces fill the gaps
left by long ones. A task processes its lanes sequentially, so the partition count never exceeds the
session's shuffle partitions. The order depends only on the rows, so packing is deterministic across
task retries and clusters.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.bpe import ID_TYPE, token_count
from loglens.llm.ragged import make_struct_array
from loglens.llm.tables import unique_column_name, with_fields
from loglens.operators.skew import shuffle_partitions
from loglens.schema import column

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 4096
WAVES_PER_LANE = 4


class BestFitPacker:
    """Online bin packer that places each item in the fullest open bin that can hold it.

    Free space is tracked in a bitmask: bit `n` is set if any open bin has exactly `n` free slots,
    so the best fit is the lowest set bit at or above the item's size. If no bin fits and
    `open_bins` bins are already open, the fullest (the lowest set bit) is closed to open a new one.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.open_bins = open_bins
        self.n_open = 0
        self.n_bins = 0
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)

    def _take_tightest(self, min_space: int) -> tuple[int, int]:
        fit_mask = self._free_spaces >> min_space
        space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_space[space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << space
        self.n_open -= 1
        return bins.pop(), space

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if not 0 <= size <= self.capacity:
            raise ValueError(
                f"A piece of {size} tokens can't go in a sequence of {self.capacity}"
            )
        if self._free_spaces >> size:
            bin_id, space = self._take_tightest(size)
        else:
            if self.n_open == self.open_bins:
                self._take_tightest(0)
            bin_id, space = self.n_bins, self.capacity
            self.n_bins += 1
        if space > size:
            self._bins_by_space[space - size].append(bin_id)
            self._free_spaces |= 1 << space - size
            self.n_open += 1
        return bin_id, self.capacity - space


def split_into_pieces(
    encoded: DataFrame, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Append `end_id` to each row's `token_ids` and split rows that then exceed `capacity`.

    Returns one row per piece with `piece` (zero-based), `start`, `length` and its own `token_ids`,
    overwriting input columns with those names. Empty or null `token_ids` produce a single piece
    containing only `end_id`. Other columns are copied to every piece, so drop the text first.
    """
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    piece_bytes = capacity * ID_TYPE.itemsize
    terminated_ids = F.concat(F.coalesce("token_ids", F.lit(b"")), F.lit(end_bytes))
    index_column = unique_column_name(encoded, "number")
    start_column = unique_column_name(encoded, "first_byte")
    splits = F.posexplode_outer(
        F.sequence(F.lit(1), F.length("token_ids"), F.lit(piece_bytes))
    )
    piece_ids = F.substring("token_ids", F.col(start_column), piece_bytes)
    piece_columns = {
        "piece": F.col(index_column),
        "start": F.col(index_column).cast("long") * capacity,
        "length": token_count(piece_ids),
        "token_ids": piece_ids,
    }
    pieces = encoded.withColumn("token_ids", terminated_ids).select(
        "*", splits.alias(index_column, start_column)
    )
    return pieces.withColumns(piece_columns).drop(index_column, start_column)


def pack_pieces(
    pieces: DataFrame,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    expected_rows: int | None = None,
) -> DataFrame:
    """Bin-pack pieces by `length`, adding a `sequence_id` and an `offset` (contiguous from 0).

    Input columns with those names are overwritten. Every row is placed, including rows with null or
    duplicate keys; a null length is treated as 0. `key_columns` are used to partition the rows and
    break ties. `expected_rows` determines the number of lanes: an estimate is enough, and passing
    it avoids a `count()`.
    """
    if expected_rows is None:
        expected_rows = pieces.count()
    n_lanes = max(1, math.ceil(expected_rows / (open_bins * WAVES_PER_LANE)))
    n_waves = max(1, math.ceil(expected_rows / (open_bins * n_lanes)))

    @F.arrow_udf("sequence_id long, offset long")
    def pack_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Rows are sorted by lane, so only the current lane's packer needs to be cached.
        get_packer = lru_cache(maxsize=1)(
            lambda lane: BestFitPacker(capacity, open_bins)
        )
        for lane_ids, lengths in batches:
            rows = zip(lane_ids.to_pylist(), lengths.to_pylist())
            placements = [get_packer(lane).place(length) for lane, length in rows]
            bins, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield make_struct_array(
                sequence_id=bins * n_lanes + lane_ids.to_numpy(), offset=offsets
            )

    keys = [column(name) for name in key_columns]
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    lane = F.pmod(F.xxhash64(*keys, length), F.lit(n_lanes)).cast("int")
    wave = F.pmod(F.xxhash64(F.lit("wave"), *keys, length), F.lit(n_waves))
    n_partitions = min(n_lanes, shuffle_partitions(pieces.sparkSession))
    partitioned = pieces.repartitionById(n_partitions, lane % n_partitions)
    sorted_pieces = partitioned.sortWithinPartitions(lane, wave, length.desc(), *keys)
    # The UDF is stateful, so the optimiser must not re-evaluate it or push filters below it.
    return with_fields(sorted_pieces, pack_batches.asNondeterministic()(lane, length))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `token_ids` and the start `offsets` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
