"""Approximate statistics stay within their stated error of the exact values."""

import math
from linkmend.plans import jobs


def test_link_quantiles_rank_error(spark, sf_dir):
    values = sorted(r.n_links for r in jobs.sitemap_link_inventory(spark, sf_dir).collect())
    q = jobs.approx_links_per_shop_quantiles(spark, sf_dir).collect()[0]
    n = len(values)
    assert q.n_shops == n
    tolerance = max(1, math.ceil(0.01 * n))
    for p, got in ((0.5, q.q50), (0.9, q.q90), (0.99, q.q99)):
        exact_rank = max(0, math.ceil(p * n) - 1)
        ranks = [i for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= tolerance
