"""Census classifiers: stated laws and a brute-force check of naive Bayes."""

from __future__ import annotations

import math

from thresher.operators import sampling as S


def test_shuffling_keeps_all_values_of_a_field(spark):
    rows = spark.createDataFrame([(i, i % 7, str(i)) for i in range(300)], "line_id long, a int, b string")
    got = S.shuffled(rows, ["a", "b"], "line_id").collect()
    a, b = ({r["line_id"]: r["value"] for r in got if r["field"] == f} for f in "ab")
    assert sorted(a.values()) == sorted(str(i % 7) for i in range(300)) and sorted(b.values()) == sorted(map(str, range(300)))
    assert sum(int(v) == i for i, v in b.items()) < 10
