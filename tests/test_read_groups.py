"""Differences between read groups: the test statistic, its distribution and the false discovery rate."""

from __future__ import annotations

import random

import numpy as np
import pytest

from compare import assert_same_rows, data_dir, duck
from locusframe.operators.read_groups import LOCUS_CHI_SQUARE_SQL, adjusted, upper_tail
from locusframe.plans import loci as pl


def test_upper_tail_at_tabulated_quantiles():
    for df, five_percent, thousandth in [(1, 3.841459, 10.827566), (2, 5.991465, 13.815511), (3, 7.814728, 16.266236), (10, 18.307038, 29.588298), (9, 16.918978, 27.877165), (100, 124.342113, 149.449253)]:
        assert upper_tail(np.array([five_percent, thousandth, 0.0]), df) == pytest.approx([0.05, 0.001, 1.0], abs=1e-7)
    assert upper_tail(np.array([5.0]), 0).tolist() == [1.0]
    assert 0 <= upper_tail(np.array([1e6]), 3)[0] < 1e-300


def test_discovery_rate_matches_a_plain_loop(spark):
    draw = random.Random(3)
    values = [draw.choice([draw.random() ** 4, 0.25, 1.0, 0.0]) for _ in range(300)]
    order = sorted(range(300), key=lambda i: values[i])
    want, least = {}, float("inf")
    for rank in range(300, 0, -1):
        least = min(least, values[order[rank - 1]] * 300 / rank)
        want[order[rank - 1]] = least
    tests = spark.createDataFrame(list(enumerate(values)), "locus_id bigint, p_value double")
    for block in (7, 100_000):
        assert {r.locus_id: r.q_value for r in adjusted(tests, block).collect()} == pytest.approx(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loci_match_sql(spark, folder):
    got = pl.differential_expression(spark, data_dir(folder)).cache()
    assert_same_rows(got, duck(data_dir(folder), LOCUS_CHI_SQUARE_SQL), ["locus_id", "contig", "locus_start", "locus_end", "n_reads", "chi2"])
    assert got.filter("p_value IS NULL OR q_value < p_value * (1 - 1e-12) OR q_value > 1").isEmpty()
