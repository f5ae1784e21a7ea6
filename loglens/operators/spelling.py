"""Correcting misspelled event names using the frequent spellings in the same log.

There are no pairwise comparisons. Spellings that are one edit apart share a blocking key, so the
best spelling per key is an aggregation, and the cost stays linear however many names are similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.addresses import WHITE_SPACE
from loglens.functions.missing import present_text
from loglens.operators import running
from loglens.schema import column, require_columns
from loglens.sources.scratch import materialize

MIN_FREQUENCY_RATIO = 20

MISSING = "missing"
KEPT = "kept"
NORMALISED = "normalised"
RESPELT = "respelt"


def _normalized_event() -> Column:
    return F.lower(F.btrim(present_text(F.col("event")), F.lit(WHITE_SPACE)))


def _half_blocking_keys(text: Column) -> Column:
    """Return four blocking keys hashed from the halves of the string.

    A single edit leaves one half unchanged, so strings one edit apart share at least one key.
    """
    keys = []
    for length in (F.length(text), F.length(text) - 1):
        half_length = (length / 2).cast("int")
        keys += [
            F.xxhash64(length, F.left(text, half_length)),
            F.xxhash64(length, F.right(text, half_length)),
        ]
    return F.array(*keys)


def _edit_blocking_keys(text: Column) -> Column:
    """Return blocking keys that are shared only by strings within edit distance 1.

    Each key hashes the prefix and suffix around one insertion point or one character.
    """

    def hash_around_gaps(gap_width: int) -> Column:
        positions = F.sequence(
            F.lit(0), F.greatest(F.length(text) - gap_width, F.lit(0))
        )
        return F.transform(
            positions,
            lambda pos: F.xxhash64(
                F.left(text, pos), F.substr(text, pos + gap_width + 1)
            ),
        )

    return F.concat(hash_around_gaps(0), hash_around_gaps(1))


def _filter_candidate_spellings(spellings_df: DataFrame, min_ratio: int) -> DataFrame:
    """Keep spellings that share a half blocking key with one `min_ratio` times more or less frequent."""
    keyed_df = spellings_df.select(
        "rank", "count", F.explode(_half_blocking_keys(F.col("spelling"))).alias("key")
    )
    count_range_df = keyed_df.groupBy("key").agg(
        F.min("count").alias("least"), F.max("count").alias("most")
    )
    count = F.col("count")
    min_count = F.col("least")
    max_count = F.col("most")
    imbalanced_df = keyed_df.join(
        materialize(count_range_df.where(max_count >= min_ratio * min_count)), "key"
    )
    candidates_df = imbalanced_df.where(
        (max_count >= min_ratio * count) | (count >= min_ratio * min_count)
    )
    return spellings_df.join(candidates_df, "rank", "semi")


def find_spelling_corrections(
    logs: DataFrame, min_ratio: int = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Return each correctable `spelling` with its `replacement`.

    The replacement is the most frequent spelling that is at least `min_ratio` times as frequent
    and differs by one inserted, deleted or substituted character. Ties are broken
    lexicographically. Corrections are not applied transitively.
    """
    counts_df = logs.groupBy(_normalized_event().alias("spelling")).count().dropna()
    rank_order = [-F.col("count"), F.col("spelling")]
    window_cols = {"rank": running.position()}
    ranked_df = running.with_running(
        materialize(counts_df), [], rank_order, window_cols
    )
    spellings_df = materialize(
        _filter_candidate_spellings(materialize(ranked_df), min_ratio)
    )

    blocking_key = F.explode_outer(_edit_blocking_keys(F.col("spelling"))).alias("key")
    keyed_df = materialize(spellings_df.select("rank", "count", blocking_key))
    best_per_key_df = keyed_df.groupBy("key").agg(
        F.min("rank").alias("best"), F.max("count").alias("most")
    )
    matches_df = (
        keyed_df.join(best_per_key_df, "key")
        .where(
            (F.col("most") >= min_ratio * F.col("count"))
            & (F.col("best") < F.col("rank"))
        )
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
    replacements_df = spellings_df.select(
        F.col("rank").alias("best"), F.col("spelling").alias("replacement")
    )
    return (
        spellings_df.join(matches_df, "rank")
        .join(replacements_df, "best")
        .select("spelling", "replacement")
    )


def with_repaired_events(
    logs: DataFrame, min_ratio: int = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Add `event_clean` (lowercased, trimmed and spell-corrected) and the `repair` type applied."""
    logs = require_columns(logs, ["event"]).drop("event_clean", "repair")
    corrections_df = materialize(find_spelling_corrections(logs, min_ratio)).toDF(
        "_spelling", "_replacement"
    )
    spelling = F.col("_spelling")
    replacement = F.col("_replacement")
    repair_type = (
        F.when(spelling.isNull(), MISSING)
        .when(replacement.isNotNull(), RESPELT)
        .when(spelling != F.col("event"), NORMALISED)
        .otherwise(KEPT)
    )
    added_cols = (
        F.coalesce(replacement, spelling).alias("event_clean"),
        repair_type.alias("repair"),
    )
    joined_df = logs.withColumn("_spelling", _normalized_event()).join(
        corrections_df, "_spelling", "left"
    )
    return joined_df.select(*map(column, logs.columns), *added_cols)


def summarize_event_repairs(repaired_df: DataFrame) -> DataFrame:
    """Return each event name changed by `with_repaired_events`, with its repair and `n_rows`."""
    changed_df = repaired_df.where(F.col("repair").isin(NORMALISED, RESPELT))
    return changed_df.groupBy("event", "event_clean", "repair").agg(
        F.count("*").alias("n_rows")
    )
