"""Edge cases of line ends, digits and CSV fields; the values are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from shardflow.functions.keys import is_digits
from shardflow.functions.text import csv_fields, json_document, strip_line_end


def test_text_edges(spark):
    long_line = ",".join('"a,b"' for _ in range(8000))
    rows = spark.createDataFrame([("123\n",), ("a\n\n",), ('a,b,"c,d',), ('x,"1,200.50",y',), (long_line,)], "v string")
    found = [tuple(r) for r in rows.select(is_digits("v"), strip_line_end("v"), csv_fields("v")).collect()]
    assert found[0][0] is False and found[1][1] == "a\n"
    assert found[2][2] == ["a", "b", "c,d"] and found[3][2] == ["x", "1,200.50", "y"]
    assert found[4][2] == ["a,b"] * 8000


def test_json_document_must_be_the_whole_text(spark):
    texts = [' {"a":"x"} ', '{"a":"x"} {"y":1}', '{"a":"x"}}rest', '{"a":"x"},"b":1', '{"a":1,"a":2}', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(json_document("t")).alias("v"))
    assert [r["v"] for r in rows.collect()] == ['{"a":"x"}', *[None] * 6]


def test_marks_inside_a_text_are_ordinary_characters(spark):
    # texts made up to hold the characters and words that the parsers use as marks
    lines = ["a,\x01b,\x02a", '"x,\x01",￿,\x02b', "\x02,\x01,", "plain,line"]
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    assert [r[0] for r in df.select(csv_fields("t")).collect()] == [
        ["a", "\x01b", "\x02a"], ["x,\x01", "￿", "\x02b"], ["\x02", "\x01", ""], ["plain", "line"]
    ]
    texts = ['{"d":"x"},"end of text"] junk', '{"d":"x"},"\\u0065nd of text"]', '{"d":["x"]}', '{"d":"]"}', '["a"],"no more text"]', "[1]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_document("t").isNotNull()).collect()] == [False, False, True, True, False, True]
