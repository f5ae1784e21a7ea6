"""Near-duplicate candidate pairs among the followers of a leader, without an all-pairs comparison.

Each follower is represented by its *differences* from the leader: the shingles whose counts differ.
The further two followers are from the leader, the more their differences must overlap for them to
be similar. The required overlap is the sum of one term per follower, its `need`. Prefix filtering
on the differences, rarest first, keeps only pairs that can reach that overlap. This prunes both
independently edited near-duplicates and texts that only share a passage, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.prob_minhash import ROUNDING_TOLERANCE, Shingles, shingle_pairs
from loglens.llm.tables import stored, aggregate_for_skew_join
from loglens.operators.running import cumulative_frame

_FOLLOWER = ("leader", "node", "root", "outsider")
_DIFFERENCES_SCHEMA = "leader long, node long, root long, outsider boolean, token long, weight double, need double"


def compute_differences(
    shingles: Shingles, leader_index: int, follower_index: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a follower's difference tokens, their weights, and its share of the required overlap.

    For weights `x` and `y`, the probability Jaccard is at most `(I + R) / U`, where `I` and `U` sum
    `min(x, y)` and `max(x, y)`, and `R` sums `|x - y|` over the shared shingles. All three can be
    derived from, or bounded by, the differences. Two followers therefore reach the threshold only
    if the minimum weights of their shared tokens sum to at least their combined required overlap.
    """
    hashes = np.concatenate(
        [shingles.hashes[leader_index], shingles.hashes[follower_index]]
    )
    hashes, inverse = np.unique(hashes, return_inverse=True)
    leader_weights, follower_weights = (
        np.bincount(indices, shingles.weights[text_index], len(hashes))
        for indices, text_index in zip(
            np.split(inverse, [len(shingles.hashes[leader_index])]),
            (leader_index, follower_index),
        )
    )
    delta = follower_weights - leader_weights
    removed_weight = -delta[delta < 0].sum()
    added_weight = delta[delta > 0].sum()
    weight_mismatch = np.abs(follower_weights - np.maximum(leader_weights, 1))[
        follower_weights > 0
    ].sum()
    slack = weight_mismatch + (1 - threshold) * leader_weights.sum() / 2
    required_overlap = (removed_weight + threshold * added_weight - slack) / (
        1 + threshold
    )
    # Every follower gets the zero-weight sentinel token 0, so pairs that require no overlap still join.
    tokens = np.append(
        np.where(delta > 0, hashes, ~hashes)[delta != 0].view(np.int64), 0
    )
    return (
        tokens,
        np.append(np.abs(delta[delta != 0]), 0),
        required_overlap - ROUNDING_TOLERANCE * leader_weights.sum(),
    )


def _difference_rows(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = shingle_pairs(batch["leader_text"], batch["text"], shingle_words)
        for block, shingles, pairs in blocks:
            tokens, weights, required_overlaps = zip(
                *(compute_differences(shingles, *p, threshold) for p in pairs)
            )
            row_indices = np.repeat(np.arange(len(pairs)), list(map(len, tokens)))
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][block].take(row_indices) for name in _FOLLOWER
                    },
                    "token": np.concatenate(tokens),
                    "weight": np.concatenate(weights),
                    "need": np.array(required_overlaps)[row_indices],
                }
            )


def find_candidate_pairs(
    followers_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return candidate pairs (`left`, `right`) from different clusters, with their cluster roots.

    Each input row has a follower's `node`, `text` and cluster `root`, its `leader` and
    `leader_text`, and an `outsider` flag that is true if it is not in the leader's cluster.
    """
    diff_batches = partial(
        _difference_rows, shingle_words=shingle_words, threshold=threshold
    )
    differences_df = followers_df.mapInArrow(diff_batches, _DIFFERENCES_SCHEMA)
    differences_df = stored(
        differences_df.withColumn("token", F.xxhash64("leader", "token"))
    )
    required_overlap = F.col("need")
    remaining_weight = F.col("rest")
    token_stats_df = aggregate_for_skew_join(
        differences_df,
        "token",
        (F.min("root") < F.max("root")).alias("spans_classes"),
        F.count("*").alias("frequency"),
        F.min(required_overlap).alias("least_need"),
        F.min(F.when(F.col("outsider"), required_overlap)).alias("least_outsider_need"),
    )
    # Two followers' overlap is at most the remaining weight (`rest`) at their rarest shared token.
    frequency_window = Window.partitionBy("leader", "node").orderBy(
        F.desc("frequency"), "token"
    )
    prefixes_df = stored(
        differences_df.join(token_stats_df.where("spans_classes"), "token")
        .withColumn("rest", F.sum("weight").over(cumulative_frame(frequency_window)))
        .where(remaining_weight >= required_overlap + F.col("least_need"))
    )

    follower_struct = F.struct("node", "root", "outsider", "need", "rest")
    outsiders_df = prefixes_df.where("outsider").select(
        "token", follower_struct.alias("a")
    )
    candidates_df = prefixes_df.where(
        remaining_weight >= required_overlap + F.col("least_outsider_need")
    )
    a, b = F.col("a"), F.col("b")
    return (
        outsiders_df.join(
            candidates_df.select("token", follower_struct.alias("b")), "token"
        )
        .where(
            (~b.outsider | (a.root < b.root))
            & (F.least(a.rest, b.rest) >= a.need + b.need)
        )
        .select(a.node, b.node, a.root, b.root)
        .toDF("left", "right", "left_root", "right_root")
        .distinct()
    )
