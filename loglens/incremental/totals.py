"""Running totals per IP address."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.numbers import null_to_zero
from loglens.incremental.pruning import BUCKET, Reach, address_bucket
from loglens.operators.cleaning import drop_missing
from loglens.operators.features import with_ipv4_validity
from loglens.schema import IP_COLUMN, TIMESTAMP_COLUMN, require_columns
from loglens.sources.store import Commit, Store, Table

TOTALS = Table("address_totals", key=(IP_COLUMN, BUCKET), partition_by=BUCKET)

# One row per distinct (address, user) pair. This avoids skew: the users of a gateway address are
# distributed across tasks instead of being collected into one set.
ADDRESS_USERS = Table("address_users", partition_by=BUCKET)


def merge_totals(
    commit: Commit,
    df: DataFrame,
    load_scope: Reach,
    also: Mapping[str, Column] | None = None,
) -> None:
    """Upsert the totals of the addresses in `df`, which must have timestamp and address columns.

    `also` maps the names of additional count columns to the conditions that they count.
    """
    require_columns(df, [IP_COLUMN, TIMESTAMP_COLUMN, "user"])
    pairs_df = drop_missing(df, ["user"]).select(IP_COLUMN, "user").distinct()
    stored_pairs_df = commit.before(ADDRESS_USERS)
    if stored_pairs_df is not None:
        pairs_df = pairs_df.join(
            load_scope.of_addresses(stored_pairs_df), [IP_COLUMN, "user"], "anti"
        )
    new_users_df = commit.write(
        ADDRESS_USERS, pairs_df.select("*", address_bucket())
    ).select(IP_COLUMN, F.lit(1).alias("unique_users_per_ip"))

    count_conditions = {"count_per_ip": F.lit(True), **(also or {})}
    partial_totals_df = (
        df.groupBy(IP_COLUMN)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.max(TIMESTAMP_COLUMN).alias("last_time"),
            F.lit(True).alias("changed"),
        )
        .unionByName(new_users_df, allowMissingColumns=True)
    )
    stored_df = commit.before(TOTALS)
    if stored_df is not None:
        partial_totals_df = partial_totals_df.unionByName(
            load_scope.of_addresses(stored_df), allowMissingColumns=True
        )
    totals_df = partial_totals_df.groupBy(IP_COLUMN).agg(
        *[
            null_to_zero(F.sum(name)).alias(name)
            for name in [*count_conditions, "unique_users_per_ip"]
        ],
        F.max("last_time").alias("last_time"),
        F.max("changed").alias("changed"),
    )
    commit.write(
        TOTALS, totals_df.where("changed").drop("changed").select("*", address_bucket())
    )


def read_totals(store: Store) -> DataFrame:
    """Return each address's IPv4 validity, row count, distinct user count and latest timestamp."""
    return with_ipv4_validity(store.read(TOTALS)).select(
        IP_COLUMN, "is_valid_ipv4", "count_per_ip", "unique_users_per_ip", "last_time"
    )
