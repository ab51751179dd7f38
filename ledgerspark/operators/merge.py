"""Upserts of claim versions and policyholder rows into existing state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import CLEAN_CLAIMS_SCHEMA
from ledgerspark.operators.dedup import claim_version_sort, keep_latest_claims, keep_top_by
from ledgerspark.operators.history import same_values
from ledgerspark.session import run_dir
from ledgerspark.sinks.files import write_table
from ledgerspark.sinks.state import VersionedState


def stored_versions(state: VersionedState, incoming: DataFrame) -> DataFrame:
    """The state's versions of the ``incoming`` claims; only the hash buckets of their ids are read."""
    return state.read(CLEAN_CLAIMS_SCHEMA, state.touched_buckets(incoming), incoming)


def changed_claims(before: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ``incoming`` claim versions that win against the stored ones ``before``.

    They are compared by the same total order as in the batch clean-up.  Rows
    that lose to a stored version, or repeat it, change nothing.
    """
    both = before.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
    return keep_top_by(both, ["claim_id"], [*claim_version_sort(), F.col("_new")]).where("_new").drop("_new")


def store_claims(state: VersionedState, batch: DataFrame, batch_id: str | None = None) -> None:
    """Merge normalised claim rows into the claim version state.

    Applying the same batch again changes nothing and writes nothing.  A batch
    id already committed is skipped; it must be unique among all writers of the
    state.
    """
    if batch_id is None or not state.has_committed(batch_id):
        staging = run_dir(state.spark, "changed_claims")
        incoming = write_table(keep_latest_claims(batch), f"{staging}/incoming")
        state.upsert(write_table(changed_claims(stored_versions(state, incoming), incoming), f"{staging}/claims"), batch_id)


def merge_claim_versions(state: VersionedState, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """The claim version state after ``store_claims``."""
    store_claims(state, batch, batch_id)
    return state.read(CLEAN_CLAIMS_SCHEMA)


def upsert_dimension(state: DataFrame, batch_latest: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Merge the latest batch row per key into a dimension, flagging each key's change.

    Batch rows are newer than the state, so a key present in the batch takes
    the batch values.  ``change`` is 'inserted' for new keys, 'updated' when an
    attribute differs (null equals null), else 'unchanged'.
    """
    s = state.select(key, *[F.col(a).alias(f"_s_{a}") for a in attrs], F.lit(True).alias("_in_state"))
    b = batch_latest.select(key, *[F.col(a).alias(f"_b_{a}") for a in attrs], F.lit(True).alias("_in_batch"))
    both = s.join(b, key, "full")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_state = F.coalesce(F.col("_in_state"), F.lit(False))
    merged = [F.when(in_batch, F.col(f"_b_{a}")).otherwise(F.col(f"_s_{a}")).alias(a) for a in attrs]
    change = (
        F.when(~in_state, F.lit("inserted"))
        .when(in_batch & ~same_values(attrs, left_prefix="_s_", right_prefix="_b_"), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return both.select(key, *merged, change.alias("change"))


def merge_policyholders(state: VersionedState, batch_latest: DataFrame) -> DataFrame:
    """Merge the latest batch row per policyholder into the stored dimension; returns all of it with each row's change.

    Only buckets with an inserted or updated policyholder are written.
    """
    stored = state.read(batch_latest.schema)
    attrs = [c for c in batch_latest.columns if c != state.key]
    merged = write_table(upsert_dimension(stored, batch_latest, state.key, attrs), f"{run_dir(state.spark, 'merged_policyholders')}/rows")
    buckets = state.touched_buckets(merged.where("change <> 'unchanged'").select(state.key))
    if buckets:
        state.commit(merged.drop("change").where(state.bucket_of().isin(buckets)), buckets=buckets)
    return merged
