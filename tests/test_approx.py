"""Approximate jobs stay within their stated error bounds (checked against exact answers)."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import approx
from ledgerspark.plans.stages import ClaimRun
from ledgerspark.sources import tables


def test_heavy_policyholders(spark, sf_mid):
    got = {r[0]: r[1] for r in approx.approx_heavy_policyholders(spark, sf_mid).collect()}
    ids = tables.claim_records(spark, sf_mid).select(F.trim("policyholder_id").alias("p"))
    n = ids.count()
    exact = {r[0]: r[1] for r in ids.groupBy("p").count().collect()}
    must = {k for k, v in exact.items() if k not in (None, "") and v >= 0.01 * n}
    assert must <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_distinct_policyholders(spark, sf_mid):
    got = approx.approx_distinct_policyholders(spark, sf_mid).collect()
    n = ClaimRun(spark, sf_mid).normalized().where(F.col("claim_date").isNotNull())
    ym = F.date_format("claim_date", "yyyy-MM")
    exact = {r[0]: (r[1], r[2]) for r in n.groupBy(ym).agg(F.count_distinct("policyholder_id"), F.count("*")).collect()}
    for r in got:
        d, rows = exact[r["year_month"]]
        assert r["rows"] == rows
        assert abs(r["distinct_policyholders"] - d) <= 0.05 * d


def test_amount_quantiles_rank_band(spark, sf_mid):
    got = approx.approx_amount_quantiles(spark, sf_mid).collect()
    clean = ClaimRun(spark, sf_mid).clean().select("region", "claim_amount").toPandas()
    for r in got:
        vals = sorted(clean[clean.region.isna()].claim_amount if r.region is None else clean[clean.region == r.region].claim_amount)
        n = len(vals)
        assert r.claim_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counts_over_periods(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = ClaimRun(spark, data).normalized().where("claim_date IS NOT NULL").select("claim_date", "policyholder_id", "claim_id").collect()
    by_month = defaultdict(list)
    for day, holder, claim in rows:
        by_month[12 * day.year + day.month - 1].append((holder, claim))
    found = {(r.last_month, r.months): tuple(r)[2:] for r in approx.distinct_counts_any_period(spark, data).collect()}
    assert len(found) == 3 * len(by_month)
    for last in by_month:
        for months in (3, 12, 36):
            own = [r for m in range(last - months + 1, last + 1) for r in by_month.get(m, [])]
            n, *estimates = found[f"{last // 12:04}-{last % 12 + 1:02}", months]
            assert n == len(own)
            for k, estimate in enumerate(estimates):
                exact = len({r[k] for r in own} - {None})
                assert abs(estimate - exact) <= 0.05 * exact
