"""Snapshots read from comma-separated files: every value as written, every odd line set aside."""

from __future__ import annotations

import math

from thresher.sources.truck_files import read_truck_files
from thresher.sources.trucks import FeatureCatalog

CATALOG = FeatureCatalog(("aa_000", "ab_000"), ("aa_000", "ab_000"), {})


def test_values_and_odd_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'record_id,split,class,truck_id,aa_000,ab_000\n'
        '1,train,neg,7,0.1,na\n'
        '1,train,neg,7,0.1,na\n'
        '2,test," Pos, ""é""\r\nx ",7,NaN,-Infinity\n'
        '3,test,"",na,1e300,0\n'
        '4,test,na,8,1\n'
        '5,test,neg,8,1,2,3\n'
        '6,test,neg,8,many,2\n'
        'na,test,neg,8,1,2\n'.encode())
    (tmp_path / "b.csv").write_text("ab_000,truck_id,aa_000,class,record_id,split\n5.5,9,na, neg ,10,train\n")
    (tmp_path / "c.csv").write_text("11,train,neg,7,1,2\n")
    rows, aside = read_truck_files(spark, str(tmp_path), CATALOG)
    found = {r.record_id: tuple(r)[1:] for r in rows.collect()}
    assert rows.count() == len(found) == 4
    assert found[1] == ("train", "neg", 7, [0.1, None])
    assert found[2][:3] == ("test", ' Pos, "é"\r\nx ', 7)
    assert math.isnan(found[2][3][0]) and found[2][3][1] == -math.inf
    assert found[3] == ("test", "", None, [1e300, 0.0])
    assert found[10] == ("train", " neg ", 9, [None, 5.5])
    assert sorted((r.reason, r.file[-5:]) for r in aside.collect()) == [
        ("bad_number", "a.csv"), ("no_header", "c.csv"), ("no_record", "a.csv"), ("wrong_width", "a.csv"), ("wrong_width", "a.csv")]
