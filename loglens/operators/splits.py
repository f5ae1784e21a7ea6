"""Exact-size train/test splits and folds that don't depend on partitioning or row order.

`randomSplit` and `sampleBy` only approximate their sizes, and ranking all rows of a class would
sort the table. Here the rows are ordered by a seeded hash of their id, and two passes over a
narrow projection find the boundary rows between parts. Each row is then assigned to a part by
comparing it with the boundaries, so the table itself is never shuffled.
"""

import logging
import math
import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.numbers import flag
from loglens.operators import running
from loglens.operators.skew import SLICES_PER_TASK, target_parallelism, sort_key
from loglens.schema import ROW_ID, TIMESTAMP_COLUMN

logger = logging.getLogger(__name__)

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.25
DEFAULT_FOLDS = 5

TRAIN, TEST = "train", "test"


class _StratifiedOrder:
    """A seeded random ordering of each class, with row counts bucketed by the hash's top bits."""

    def __init__(self, rows: DataFrame, label: Column, id_column: str, seed: int):
        id_hash = F.xxhash64(F.lit(seed).cast("long"), id_column)
        bucket_bits = max(
            8, (SLICES_PER_TASK * target_parallelism(rows.sparkSession)).bit_length()
        )
        self._label = label
        self._place = sort_key([id_hash, F.col(id_column)])
        self._rows = rows.select(
            F.when(label.isin(0, 1), label).otherwise(-1).alias("label"),
            F.shiftright(id_hash, 64 - bucket_bits).alias("bucket"),
            self._place.alias("place"),
        )
        self._buckets: dict[int, list[tuple[int, int]]] = {}
        for label_value, bucket, size in sorted(
            self._rows.groupBy("label", "bucket").count().collect()
        ):
            self._buckets.setdefault(label_value, []).append((bucket, size))
        if -1 in self._buckets:
            raise ValueError("Every label must be 0 or 1")
        self.class_sizes = {
            label_value: sum(size for _, size in buckets)
            for label_value, buckets in self._buckets.items()
        }

    def part(self, part_sizes: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's part index when every class is split into parts of the given sizes."""
        boundaries = [
            self._locate(label, offset)
            for label, sizes in part_sizes.items()
            for offset in accumulate(sizes)
            if offset < self.class_sizes[label]
        ]
        boundary_keys = self._places_at(set(boundaries)) if boundaries else {}
        boundary_flags = [
            flag(
                (self._label == boundary[0]) & (self._place >= boundary_keys[boundary])
            )
            for boundary in boundaries
        ]
        return reduce(operator.add, boundary_flags, F.lit(0))

    def _locate(self, label: int, offset: int) -> tuple[int, int, int]:
        """Return the label, bucket and in-bucket rank of the row at a 0-based offset in its class."""
        for bucket, size in self._buckets[label]:
            if offset < size:
                break
            offset -= size
        return label, bucket, offset + 1

    def _places_at(
        self, locations: set[tuple[int, int, int]]
    ) -> dict[tuple[int, int, int], Column]:
        def matches_location(col_names: Sequence[str]) -> Column:
            lookup_keys = [
                ":".join(map(str, location[: len(col_names)])) for location in locations
            ]
            return F.concat_ws(":", *col_names).isin(lookup_keys)

        bucket_window = Window.partitionBy("label", "bucket").orderBy("place")
        boundary_rows = (
            self._rows.where(matches_location(["label", "bucket"]))
            .withColumn("rank", F.row_number().over(bucket_window))
            .where(matches_location(["label", "bucket", "rank"]))
            .select("label", "bucket", "rank", F.to_json("place"))
            .collect()
        )
        sort_key_type = self._rows.schema["place"].dataType
        return {
            tuple(location): F.from_json(F.lit(key_json), sort_key_type)
            for *location, key_json in boundary_rows
        }


def allocate_test_quotas(
    class_sizes: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate `ceil(n * test_share)` test rows across classes by the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    exact_quotas = {
        label: Fraction(n_test * size, n_rows) for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    labels_by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in labels_by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def fold_sizes(class_sizes: Mapping[int, int], folds: int) -> dict[int, list[int]]:
    """Return fold sizes that differ by at most one, both within each class and overall."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")
    sizes, next_fold = {}, 0
    for label, n_rows in sorted(class_sizes.items()):
        base_size, remainder = divmod(n_rows, folds)
        sizes[label] = [
            base_size + ((fold - next_fold) % folds < remainder)
            for fold in range(folds)
        ]
        next_fold += remainder
    return sizes


def _stratified_quotas(ordering: _StratifiedOrder, test_share: float) -> dict[int, int]:
    for label, size in ordering.class_sizes.items():
        if size < 2:
            raise ValueError(
                f"Class {label} has only one row; stratifying needs at least two"
            )
    quotas = allocate_test_quotas(ordering.class_sizes, test_share)
    n_test = sum(quotas.values())
    logger.info(
        "Split into %d training rows and %d test rows, of which %d positives and %d negatives",
        sum(ordering.class_sizes.values()) - n_test,
        n_test,
        quotas.get(1, 0),
        quotas.get(0, 0),
    )
    return quotas


def _assign_split(ordering: _StratifiedOrder, quotas: Mapping[int, int]) -> Column:
    part_index = ordering.part({label: [quota] for label, quota in quotas.items()})
    return F.when(part_index == 0, TEST).otherwise(TRAIN)


def with_random_split(
    rows: DataFrame,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Add a random `split` column (`train` or `test`) based only on the unique row ids."""
    ordering = _StratifiedOrder(rows, F.lit(0), id_column, seed)
    quotas = allocate_test_quotas(ordering.class_sizes, test_share)
    return rows.withColumn("split", _assign_split(ordering, quotas))


def with_stratified_split(
    rows: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `split` column (`train` or `test`), stratified by `label`."""
    ordering = _StratifiedOrder(rows, F.col("label"), ROW_ID, seed)
    return rows.withColumn(
        "split", _assign_split(ordering, _stratified_quotas(ordering, test_share))
    )


def with_stratified_folds(
    rows: DataFrame, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 0-based `fold` column, stratified by `label`."""
    ordering = _StratifiedOrder(rows, F.col("label"), ROW_ID, seed)
    return rows.withColumn(
        "fold", ordering.part(fold_sizes(ordering.class_sizes, folds))
    )


def with_holdout_and_folds(
    rows: DataFrame,
    test_share: float = DEFAULT_TEST_SHARE,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified `fold` column that is null on the test rows of `with_stratified_split`."""
    ordering = _StratifiedOrder(rows, F.col("label"), ROW_ID, seed)
    quotas = _stratified_quotas(ordering, test_share)
    train_sizes = {
        label: size - quotas[label] for label, size in ordering.class_sizes.items()
    }
    sizes = fold_sizes(train_sizes, folds)
    part_index = ordering.part(
        {label: [quotas[label], *sizes[label]] for label in quotas}
    )
    return rows.withColumn("fold", F.nullif(part_index, F.lit(0)) - 1)


def with_chronological_split(
    rows: DataFrame, test_share: float = DEFAULT_TEST_SHARE
) -> DataFrame:
    """Add `split` to timestamped rows: `test` for the latest by time and `row_id`, else `train`."""
    order = [F.unix_micros(TIMESTAMP_COLUMN), F.col(ROW_ID)]
    n_rows = rows.count()
    if not n_rows:
        return rows.withColumn("split", F.lit(TRAIN))
    n_train = n_rows - allocate_test_quotas({0: n_rows}, test_share)[0]
    first_test_row = running.order_values_at_offset(rows, order, n_train)
    is_test = sort_key(order) >= sort_key(
        [F.lit(value).cast("long") for value in first_test_row]
    )
    return rows.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def class_balance(rows: DataFrame) -> DataFrame:
    """Return the `n_rows`, `negatives` and `positives` counts for each `split`."""
    return rows.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
