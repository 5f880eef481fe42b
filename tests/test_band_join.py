"""The bucketed band join against a brute-force pairing of the same rows."""

from __future__ import annotations

import random

import pytest

from fxsavings.operators.band_join import band_join


def _brute(left, right, lower, upper):
    return sorted(
        (li, ri)
        for li, lk, lt in left
        for ri, rk, rt in right
        if lk is not None and lk == rk and lower <= rt - lt <= upper
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("lower,upper,bucket", [(-30_000, 30_000, 60_000), (-5_000, 20_000, 7_000), (0, 0, 1_000)])
def test_band_join_equals_brute_force(spark, seed, lower, upper, bucket):
    rng = random.Random(seed)
    # Made-up rows: few keys (one of them hot), times clustered so that many
    # rows sit exactly on a band edge or a bucket edge.
    keys = [1, 1, 1, 2, 3, None]
    left = [(i, rng.choice(keys), rng.choice([0, 1, 5_000, 30_000, 59_999, 60_000]) + rng.randrange(-2, 3) * 1_000) for i in range(60)]
    right = [(i, rng.choice(keys), rng.choice([0, 30_000, 60_000, -30_000, 90_000]) + rng.randrange(-40, 41) * 500) for i in range(80)]
    ldf = spark.createDataFrame(left, "l_id int, l_key long, l_ms long")
    rdf = spark.createDataFrame(right, "r_id int, r_key long, r_ms long")
    got = sorted(
        (r.l_id, r.r_id)
        for r in band_join(ldf, rdf, "l_key", "r_key", "l_ms", "r_ms", lower, upper, bucket).collect()
    )
    assert got == _brute(left, right, lower, upper)
    semi = sorted(r.l_id for r in band_join(ldf, rdf, "l_key", "r_key", "l_ms", "r_ms", lower, upper, bucket, how="left_semi").collect())
    anti = sorted(r.l_id for r in band_join(ldf, rdf, "l_key", "r_key", "l_ms", "r_ms", lower, upper, bucket, how="left_anti").collect())
    matched = sorted({li for li, _ in _brute(left, right, lower, upper)})
    assert semi == matched
    assert anti == sorted(set(range(60)) - set(matched))


def test_band_join_drops_identical_copies(spark):
    ldf = spark.createDataFrame([(1, 7, 0), (1, 7, 0)], "l_id int, l_key long, l_ms long")
    rdf = spark.createDataFrame([(1, 7, 10), (1, 7, 10), (2, 7, 10)], "r_id int, r_key long, r_ms long")
    rows = band_join(
        ldf, rdf, "l_key", "r_key", "l_ms", "r_ms", -30_000, 30_000, 60_000, distinct_left=True, distinct_right=True
    ).collect()
    assert sorted((r.l_id, r.r_id) for r in rows) == [(1, 1), (1, 2)]
