"""Whole-text JSON checks on payloads and raw lines. All broken texts are made up for the test."""

from pyspark.sql import functions as F

from starsift.functions.columns import event_label, json_action
from starsift.operators.quality import is_json_object


def test_text_after_an_object_makes_it_invalid(spark):
    good = '{"action":"started"}'
    texts = [good, f" {good} ", good + "]", good + "] junk", good + " junk", f"{good},{good}", good + "}", "[1]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    got = {r.i: (r.label, r.ok) for r in df.select("i", event_label(F.lit("E"), "payload").alias("label"), is_json_object("payload").alias("ok")).collect()}
    assert got == {i: ('E"started"', True) if i < 2 else ("E", False) for i in range(len(texts))}


def test_numbers_keep_their_digits(spark):
    cases = {
        '{"action":1.50}': "1.50",
        '{"action" : 1e3 , "x": 1}': "1e3",
        '{"action":-0.0}': "-0.0",
        '{"action":7}': "7",
        '{"pull":{"action":2.50},"action":12345678901234567890123}': "12345678901234567890123",
        '{"pull":{"action":9},"action":2.50}': "2.50",
        '{"pull":{"action":9}}': None,
        '{"action":"1.50"}': '"1.50"',
    }
    rows = spark.createDataFrame([(p,) for p in cases], "payload string")
    assert {r.payload: r.a for r in rows.select("payload", json_action("payload").alias("a")).collect()} == cases


def test_an_action_named_with_escapes_counts(spark):
    rows = spark.createDataFrame([('{"\\u0061ction":"opened"}',)], "payload string")
    assert rows.select(json_action("payload")).first()[0] == '"opened"'
