"""Near-duplicate detection using ProbMinHash LSH banding and exact verification.

Two texts are linked if the probability Jaccard similarity of their weighted word shingles reaches a
threshold, and a duplicate class is a connected component of those links. Identical texts are first
collapsed into one *node*. Nodes whose signatures match in a band share a *bucket*. Buckets are
never capped or expanded into all pairs:

1. Each member is verified against its bucket's *leader*, the member with the most bucket
   collisions. This resolves a group of near duplicates in linear time, regardless of its size.
2. If a leader's *followers* (the other members) still span several classes, links may be missing.
   `follower_pairs` prunes nearly all follower pairs without false negatives, and the remaining
   pairs are verified too.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, with_roots
from loglens.llm.follower_pairs import find_candidate_pairs
from loglens.llm.prob_minhash import (
    ROUNDING_TOLERANCE,
    Shingles,
    band_hashes,
    parity_bits,
    probability_jaccard,
    shingle_pairs,
    compute_signatures,
)
from loglens.llm.ragged import Ragged, block_slices, byte_lengths, make_struct_array
from loglens.llm.tables import (
    content_key,
    stored,
    materialize_result,
    aggregate_for_skew_join,
    as_text,
    unique_column_name,
    with_lookup,
)
from loglens.schema import column


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Shingling and LSH parameters.

    With the defaults, a pair exactly at the threshold has a 1 in 17,000 chance of sharing no band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_registers: int = 6

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_registers


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return Ragged(matrix.ravel().view(np.int64), offsets).to_lists()


def _build_nodes(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Build one node per distinct text, with its `buckets`, `sketch`, minimum `id` and `copies`."""

    @F.arrow_udf("buckets array<long>, sketch array<long>")
    def hash_texts(batch: pa.Array) -> pa.Array:
        chunks = []
        for block in block_slices(byte_lengths(batch) + 16 * settings.n_registers):
            shingles = Shingles.of(batch[block], settings.shingle_words)
            signatures = compute_signatures(shingles, settings.n_registers)
            buckets = band_hashes(signatures, settings.n_bands)
            sketch = parity_bits(signatures)
            chunks.append(
                make_struct_array(
                    buckets=_to_list_array(buckets), sketch=_to_list_array(sketch)
                )
            )
        return pa.concat_arrays(chunks)

    return (
        texts.select("key", "id", hash_texts("text").alias("signed"))
        .groupBy("key")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("signed").alias("signed"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "key",
            "id",
            "copies",
            "signed.*",
        )
    )


def _pair_with_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with the `leader` of each of its buckets, excluding self-pairs."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = aggregate_for_skew_join(
        entries, "bucket", F.count("*").alias("size")
    ).where(F.col("size") > 1)
    members = stored(
        entries.join(sizes, "bucket")
        .groupBy("node")
        .agg(F.sum("size").alias("company"), F.collect_list("bucket").alias("buckets"))
        .select("node", "company", F.explode("buckets").alias("bucket"))
    )
    leaders = aggregate_for_skew_join(
        members, "bucket", F.max(F.struct("company", "node")).node.alias("leader")
    )
    followers = members.join(leaders, "bucket").where(F.col("node") != F.col("leader"))
    return followers.select("leader", "node").distinct()


def _passes_sketch_filter(
    left: Column, right: Column, settings: NearDuplicateSettings
) -> Column:
    """Check that the Hamming distance between two sketches is small enough for a match.

    The cutoff is six standard deviations above the expected distance of a pair at the threshold.
    """
    word_indices = range(math.ceil(settings.n_registers / 64))
    distance = sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in word_indices)
    mismatch_prob = (1 - settings.threshold) / 2
    expected = settings.n_registers * mismatch_prob
    return distance <= expected + 6 * math.sqrt(expected * (1 - mismatch_prob))


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    """Rename `node` to `side` and prefix the other columns with it."""
    return df.toDF(
        *(side if name == "node" else f"{side}_{name}" for name in df.columns)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep the (`left`, `right`) node pairs whose exact similarity reaches the threshold."""

    @F.arrow_udf("double")
    def similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        blocks = shingle_pairs(left_texts, right_texts, settings.shingle_words)
        scores = [
            probability_jaccard(shingles, *pair)
            for _, shingles, rows in blocks
            for pair in rows
        ]
        return pa.array(scores, pa.float64())

    return (
        pairs.join(_prefix_columns(texts, "left"), "left")
        .join(_prefix_columns(texts, "right"), "right")
        .where(
            _passes_sketch_filter(F.col("left_sketch"), F.col("right_sketch"), settings)
        )
        .where(
            similarity("left_text", "right_text")
            >= settings.threshold - ROUNDING_TOLERANCE
        )
        .select(pairs.columns)
    )


def _find_multi_class_followers(followers: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the followers, with their `root`, of leaders whose followers span several classes."""
    followers = stored(with_roots(followers, roots, "node", "root"))
    root = F.col("root")
    leaders = aggregate_for_skew_join(
        followers, "leader", (F.min(root) < F.max(root)).alias("mixed")
    )
    mixed_leaders = stored(
        with_roots(leaders.where("mixed"), roots, "leader", "leader_root")
    )
    in_other_class = (root != F.col("leader_root")).alias("outsider")
    return followers.join(mixed_leaders, "leader").select(
        "leader", "node", "root", in_other_class
    )


def _cluster_texts(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Map each distinct text's `key` to its class's `size` and `first` row (`id` and `key`)."""
    nodes = stored(_build_nodes(texts, settings))
    followers = stored(_pair_with_bucket_leaders(nodes))
    paired_nodes = followers.select(
        F.explode(F.array("leader", "node")).alias("node")
    ).distinct()
    candidates = stored(
        nodes.join(paired_nodes, "node")
        .join(texts.select("key", "text").dropDuplicates(["key"]), "key")
        .select("node", "sketch", "text")
    )
    roots = connected_components(
        _verify_pairs(followers.toDF("left", "right"), candidates, settings)
    )
    clustered = with_roots(
        nodes.select("node", "key", "id", "copies"), roots, "node", "root"
    )

    unresolved = stored(_find_multi_class_followers(followers, roots))
    if not unresolved.isEmpty():
        node_texts = candidates.drop("sketch")
        unresolved = unresolved.join(
            _prefix_columns(node_texts, "leader"), "leader"
        ).join(node_texts, "node")
        pairs = find_candidate_pairs(
            unresolved, settings.shingle_words, settings.threshold
        )
        root_edges = _verify_pairs(pairs, candidates, settings).select(
            "left_root", "right_root"
        )
        merged_roots = connected_components(root_edges.toDF("left", "right"))
        clustered = with_roots(clustered, merged_roots, "root", "root")

    id_is_null = F.col("id").isNull().alias("lacks_id")
    first_row = F.min(F.struct(id_is_null, "id", "key")).dropFields("lacks_id")
    classes = aggregate_for_skew_join(
        clustered, "root", first_row.alias("first"), F.sum("copies").alias("size")
    )
    return clustered.join(classes, "root").select("key", "first", "size")


def _find_duplicate_classes(
    docs: DataFrame, id_column: str, text_column: str, settings: NearDuplicateSettings
) -> DataFrame:
    text = as_text(text_column)
    texts = docs.select(content_key(text), column(id_column), text).toDF(
        "key", "id", "text"
    )
    return materialize_result(
        docs.sparkSession, lambda: _cluster_texts(texts, settings)
    )


def with_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: NearDuplicateSettings = NearDuplicateSettings(),
) -> DataFrame:
    """Add `class_id`, the minimum id in the row's duplicate class, and `class_size`.

    Existing columns with those names are overwritten. Texts are compared in full, ignoring case and
    the type of whitespace. Texts shorter than a shingle match only if their words are identical, so
    null, empty and blank texts form one class. Ids do not affect matching: duplicate rows are all
    counted, and `class_id` is null only if every id in the class is null.
    """
    classes = _find_duplicate_classes(docs, id_column, text_column, settings)
    lookup = classes.select("key", F.struct("first.id", "size").alias("value"))
    joined, value_column = with_lookup(docs, content_key(as_text(text_column)), lookup)
    class_columns = {
        "class_id": F.col(value_column).id,
        "class_size": F.col(value_column).size,
    }
    return joined.withColumns(class_columns).drop(value_column)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: NearDuplicateSettings = NearDuplicateSettings(),
) -> DataFrame:
    """Keep exactly one unmodified row per duplicate class, the one with the minimum id.

    See `with_duplicate_classes` for how classes are defined.
    """
    classes = _find_duplicate_classes(docs, id_column, text_column, settings)
    join_column = unique_column_name(docs, "identity")
    key = content_key(as_text(text_column))
    join_key = F.struct(column(id_column).alias("id"), key.alias("key"))
    first_rows = classes.where(F.col("key") == F.col("first.key")).select(
        F.col("first").alias(join_column)
    )
    matched = docs.withColumn(join_column, join_key).join(
        first_rows.hint("merge"), join_column, "left_semi"
    )
    return matched.dropDuplicates([join_column]).drop(join_column)
