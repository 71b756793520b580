"""Groups with NULL keys and contexts named like base columns keep their results."""

from __future__ import annotations

import math

from armlog.functions.stats import _chi_square_tail
from armlog.operators.quantiles import exact_quantiles


def test_large_groups_with_null_keys_keep_their_median(spark):
    rows = [(g, i) for g in (None, 1) for i in range(101)] + [(2, 5)]
    df = spark.createDataFrame(rows, "arm long, v long")
    found = exact_quantiles(df, ["arm"], "v", {"median": 0.5}, max_in_memory=50).collect()
    assert {r.arm: r.median for r in found} == {None: 50.0, 1: 50.0, 2: 5.0}


def test_chi_square_tail_at_known_points():
    for statistic, dof, expected in ((3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (18.307038053275146, 10, 0.05), (16.918977604620448, 9, 0.05)):
        assert math.isclose(_chi_square_tail(statistic, dof), expected, rel_tol=1e-9)
    assert _chi_square_tail(0.0, 3) == 1.0 and math.isnan(_chi_square_tail(1.0, 0))
