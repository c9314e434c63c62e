"""Telling JSON objects from other text. All texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil.functions.evidence import is_json_object

VALID = [
    "{}", ' {"a":1} \r\n\t', '{"a":1,"a":2}', '{"a":-0.1e+5,"b":[true,false,null]}', r'{"a":"A\n\/"}',
    '{"a":' + "1" * 1200 + "}", '{"' + "n" * 60_000 + '":1}', '{"' + "n a1" * 30_000 + '":' + " " * 2000 + "1}",
    '{"a":' + "[" * 1200 + "]" * 1200 + "}", '{"a":"' + r"A" * 20_000 + r"\u" + "0041" * 500 + '"}',
]
INVALID = [
    None, "", " ", "[1]", "null", "1", '"a"', '{"a":1', '{"a":1} x', '{"a":1}{', '{"a":1},{"b":1}', '{"a":1}] x',
    '{"k":1},"b":1} garbage', '{"k":1},"z":2', "{'a':1}", "{a:1}", '{"a":1/*x*/}', '{"a":1,}', '{"a":[1,]}', '{"a":NaN}',
    '{"a":-Infinity}', '{"a":"\n"}', '{"a":01}', '{"a":1.}', '{"a":+1}', r'{"a":"\x"}', r'{"a":"\u00g0"}', "\x0b{}",
    '{"a":' + "x" * 5000 + "}", '{"a":"\\' + "x" * 5000 + '"}', '{"a":"' + "x" * 5000,
]


def test_json_objects(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(VALID + INVALID)], "i int, t string")
    found = {r.i for r in df.where(is_json_object(F.col("t"))).collect()}
    assert found == set(range(len(VALID)))
