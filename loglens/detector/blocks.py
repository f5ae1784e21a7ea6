"""Pack training examples into matrix blocks for iterative NumPy algorithms.

Serializing individual rows to Python costs more than all the computation in a pass. Each block
holds thousands of rows from a single fold, so the per-row overhead is paid only once.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.detector import scaling
from loglens.detector.examples import Examples
from loglens.detector.scaling import Moments
from loglens.schema import column
from loglens.sources.scratch import materialize

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(scaling)

BATCHES_PER_CHUNK = 4
MAX_ROWS_PER_BLOCK = 10_000

# Spark decodes thousands of values from a file per batch, so this bounds reader memory usage.
BLOCKS_PER_FILE = 16

# Downcast where possible: most features are flags or small counts, and every pass copies each block.
_BLOCK_DTYPES = ("u1", "<u2", "<f4", "<f8")


def _encode_block(matrix: np.ndarray) -> bytes:
    """Serialize a matrix as one dtype code per row, then each row in its smallest lossless dtype."""
    with np.errstate(invalid="ignore", over="ignore"):
        dtypes = [
            next(t for t in _BLOCK_DTYPES if (row.astype(t) == row).all())
            for row in matrix
        ]
    encoded_rows = (row.astype(dtype).tobytes() for row, dtype in zip(matrix, dtypes))
    return bytes(map(_BLOCK_DTYPES.index, dtypes)) + b"".join(encoded_rows)


def _decode_block(block: bytes, n_rows: int) -> np.ndarray:
    dtypes = [np.dtype(_BLOCK_DTYPES[code]) for code in block[:n_rows]]
    matrix = np.empty(
        (n_rows, (len(block) - n_rows) // sum(dtype.itemsize for dtype in dtypes))
    )
    offset = n_rows
    for row, dtype in zip(matrix, dtypes):
        row[:] = np.frombuffer(block, dtype, len(row), offset)
        offset += len(row) * dtype.itemsize
    return matrix


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        folds, *data_columns = (
            col.to_numpy() for col in pa.Table.from_batches(chunk).columns
        )
        matrix = np.array(data_columns, dtype="<f8")
        matrix[~np.isfinite(matrix)] = 0
        for fold in np.unique(folds).tolist():
            indices = np.flatnonzero(folds == fold)
            for start in range(0, len(indices), MAX_ROWS_PER_BLOCK):
                block = matrix.take(indices[start : start + MAX_ROWS_PER_BLOCK], axis=1)
                yield pa.record_batch({"fold": [fold], "block": [_encode_block(block)]})


def pack_examples(examples: Examples) -> DataFrame:
    """Pack examples with a non-null `fold` into a scratch table with columns `fold` and `block`."""
    label = F.when(F.col("label").isin(0, 1), F.col("label")).otherwise(-1)
    df = examples.rows.where(F.col("fold").isNotNull())
    df = df.select("fold", label.alias("label"), *map(column, examples.features))
    return materialize(
        df.mapInArrow(_pack_batches, "fold long, block binary"), BLOCKS_PER_FILE
    )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(fold, labels, values)` for each block, where `values` has one row per feature."""
    for batch in batches:
        for fold, block in zip(batch["fold"].to_pylist(), batch["block"]):
            matrix = _decode_block(block.as_py(), n_features + 1)
            yield fold, matrix[0].astype(int), matrix[1:]


def _compute_partition_moments(
    n_features: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    acc = {}
    for fold, labels, values in unpack_blocks(batches, n_features):
        for label in np.unique(labels).tolist():
            subset = values.compress(labels == label, axis=1)
            key = (fold, label)
            covariances = np.atleast_2d(np.cov(subset, bias=True))
            moments = Moments(
                subset.shape[1],
                subset.min(1),
                subset.max(1),
                subset.mean(1),
                covariances,
            )
            acc[key] = Moments.pooled([acc[key], moments]) if key in acc else moments
    for (fold, label), (n_rows, *arrays) in acc.items():
        stats = np.vstack(arrays).tolist()
        yield pa.RecordBatch.from_pylist(
            [dict(fold=fold, label=label, n=n_rows, numbers=stats)]
        )


def moments_by_fold(
    blocks_df: DataFrame, n_features: int
) -> dict[int, dict[int, Moments]]:
    """Compute moments per fold and label, like `scaling.moments_by_group` for packed examples."""
    schema = "fold long, label long, n long, numbers array<array<double>>"
    partials = blocks_df.mapInArrow(
        partial(_compute_partition_moments, n_features), schema
    ).collect()
    by_fold = {}
    for fold, label, n_rows, stats in sorted(partials):
        if label not in (0, 1):
            raise ValueError("Every label must be 0 or 1")
        by_label = by_fold.setdefault(fold, {})
        moments = Moments(n_rows, *np.array(stats[:3]), np.array(stats[3:]))
        by_label[label] = (
            Moments.pooled([by_label[label], moments]) if label in by_label else moments
        )
    return by_fold
