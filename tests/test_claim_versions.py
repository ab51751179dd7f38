"""Touched state buckets against merging the files one by one in Python."""

from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from ledgerspark.operators.dedup import claim_version
from ledgerspark.operators.normalize import normalize_claims
from ledgerspark.plans.claim_versions import claims_upsert_touched_buckets
from ledgerspark.plans.landing import landed_claim_rows
from ledgerspark.sources import tables


def _bucket(claim_id, n):
    if claim_id is None:
        return 42 % n
    signed = xxhash.xxh64_intdigest(claim_id.encode(), seed=42)
    return (signed - (1 << 64) if signed >= 1 << 63 else signed) % n


def _versions(rows, *keep):
    # JSON keeps a version comparable in Python; the rank gives its place among all versions.
    return [tuple(r) for r in rows.select(*keep, "claim_id", F.to_json(claim_version()).alias("v"), claim_version().alias("s")).collect()]


def test_touched_buckets_equal_merging_file_by_file(spark, sf_small):
    stored = _versions(normalize_claims(tables.claim_records(spark, sf_small)))
    landed = _versions(normalize_claims(landed_claim_rows(spark, sf_small), keep=("source_file",)), "source_file")
    arrivals = tables.landing_lines(spark, sf_small).groupBy("file_name").agg(F.min("file_arrived_at")).collect()

    def rank(s):
        return tuple((x is not None, x) if x is not None else (False, 0) for x in s[:12])

    state = {}
    for claim_id, v, s in stored:
        if claim_id not in state or rank(s) < state[claim_id][0]:
            state[claim_id] = (rank(s), v)
    by_file = defaultdict(list)
    for name, claim_id, v, s in landed:
        by_file[name].append((claim_id, v, s))
    expected = set()
    for name, _ in sorted(arrivals, key=lambda r: (r[1], r[0])):
        before = {c: state.get(c) for c, _, _ in by_file[name]}
        for claim_id, v, s in by_file[name]:
            if claim_id not in state or rank(s) < state[claim_id][0]:
                state[claim_id] = (rank(s), v)
        changed = [c for c, old in before.items() if old != state[c]]
        for n in (4, 64):
            touched, rewritten = ({_bucket(c, n) for c in ids} for ids in (before, changed))
            expected.add((name, n, len(before), len(changed), len(touched), len(rewritten)))
    got = [tuple(r) for r in claims_upsert_touched_buckets(spark, sf_small, (4, 64)).collect()]
    assert len(got) == len(expected)
    assert set(got) == expected
