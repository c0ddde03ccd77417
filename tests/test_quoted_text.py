"""Comma-separated text with quoted line breaks, cut into many small splits,
against Spark's own reader that takes whole files. All text is made up."""

import random
from collections import Counter

import pytest

from statframe.sources import read_delimited
from statframe.sources.quoted import ends_quoted
from statframe.sources.text import _csv_reader, T


def test_open_quotes_at_line_ends():
    cases = {'a,b': False, '"a,b': True, '"a",b': False, 'a,"b""': True, 'a,"b"""': False, '"a,""': True, '"a,"""': False,
             'a"b,c': False, ',"",': False, '"': True, '""': False, '"""': True, '': False, 'a,"b",c"': False}
    assert {line: ends_quoted(line, False) for line in cases} == cases
    inside = {'a,b': True, 'a"': False, 'a""': True, '","': True, '",""': False, 'x",y,"z': True, '"': False, '"""': False}
    assert {line: ends_quoted(line, True) for line in inside} == inside


def field(rng):
    text = "".join(rng.choice(['a', 'é', '1', ' ', ',', '"', '\n', '\r\n', '\n\n']) for _ in range(rng.choice([0, 1, 5, 40])))
    if rng.random() < 0.02:
        text += "long\n" * 100
    if rng.random() < 0.4 and not set(text) & set(',"\r\n'):
        return text
    return '"' + text.replace('"', '""') + '"'


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_splits_give_the_records_of_whole_files(spark, tmp_path, end):
    rng = random.Random(len(end))
    for name in "abc":
        lines = ["x,y,z", *[",".join(field(rng) for _ in range(3)) for _ in range(300)], "x,y,z", "", "1,2,3"]
        (tmp_path / f"{name}.csv").write_bytes((end.join(lines) + (end if name != "b" else "")).encode())
    columns = ["x", "y", "z"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    whole = Counter(map(tuple, _csv_reader(spark, schema).csv(str(tmp_path)).collect()))
    settings = {"spark.sql.files.maxPartitionBytes": "300b", "spark.sql.files.openCostInBytes": "0"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        read = read_delimited(spark, str(tmp_path), columns, drop_repeated_header=False)
        assert read.rdd.getNumPartitions() > 20
        got = Counter(map(tuple, read.collect()))
    finally:
        for k in settings:
            spark.conf.unset(k)
    if end == "\r\n":  # Spark's reader turns such breaks inside fields into line feeds; here they stay
        assert any("\r\n" in (x or "") for row in got for x in row)
        got = Counter(tuple(x and x.replace(end, "\n") for x in row) for row in got.elements())
    assert got == whole
    assert read_delimited(spark, str(tmp_path), columns).count() == sum(whole.values()) - 3
