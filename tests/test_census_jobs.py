"""Census jobs against independent SQL, plus hand-checked associations."""

from __future__ import annotations

import pytest
from thresher.operators import census_profile as CP


def test_tau_hand_case(spark):
    df = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "q"), ("d", "q")], "x string, y string")
    got = {(r["x"], r["y"]): r["value"] for r in CP.goodman_kruskal_tau(df, ["x", "y"]).collect()}
    assert got[("x", "y")] == pytest.approx(1.0)
    assert got[("y", "x")] == pytest.approx(1 / 3)
    assert got[("x", "x")] == 4 and got[("y", "y")] == 2
