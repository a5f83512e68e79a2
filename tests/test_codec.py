"""JSON encoding, permissive decoding and message classification."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from compare import bag, close_rows
from trafficflow.functions import classify_message, decode_values, encode_records, is_moving
from trafficflow.operators import link_stats as ls
from trafficflow.operators import messages as msg
from trafficflow.schema import RECORD_FIELDS, TRAJECTORY_SCHEMA

# Hand-written message values covering each decoding rule.
CASES = [
    ('{"name":"a","dn":5,"t":10,"link":"E1I4","v":20}', ("a", 5, None, None, 10.0, "E1I4", None, None, 20.0), "ok"),
    ('{"name":7,"dn":5,"t":10,"link":"E1I4","v":30,"extra":1}', ("7", 5, None, None, 10.0, "E1I4", None, None, 30.0), "ok"),
    ('{"name":"c","dn":5.0,"t":10,"link":"E1I4","v":40}', ("c", None, None, None, 10.0, "E1I4", None, None, 40.0), "ok"),
    ('{"name":"d","dn":5,"t":10,"link":"E1I4"}', ("d", 5, None, None, 10.0, "E1I4", None, None, None), "missing_fields"),
    ('{"name":"e","dn":5,"t":10,"link":"E1I4","v":"12.5"}', ("e", 5, None, None, 10.0, "E1I4", None, None, None), "missing_fields"),
    ('{"name":"f","dn":5,"t":15,"link":"E1I4","v":NaN}', ("f", 5, None, None, 15.0, "E1I4", None, None, "NaN"), "ok"),
    ('{"name":"g","dn":5,"T":10,"link":"E1I4","v":5}', ("g", 5, None, None, None, "E1I4", None, None, 5.0), "missing_fields"),
    ("not json", (None,) * 9, "not_object"),
    ("", (None,) * 9, "empty"),
    (None, (None,) * 9, "null_value"),
    ("{}", (None,) * 9, "missing_fields"),
    ('[{"name":"h","t":10}]', (None,) * 9, "not_object"),
    ('{"name":"i","t":10,"link":"E1', (None,) * 9, "not_object"),
    ('{"t":1,"link":"a","v":2} junk', (None,) * 9, "not_object"),
    ('{"t":1,"link":"a","v":2}{"t":1}', (None,) * 9, "not_object"),
    ('{"t":1,"link":"a","v":2},{"t":1}', (None,) * 9, "not_object"),
    ('{"t":1,"link":"a","v":2},"x":{}', (None,) * 9, "not_object"),
    ("{'t':1,'link':'a','v':2}", (None,) * 9, "not_object"),
    ("5", (None,) * 9, "not_object"),
    ("null", (None,) * 9, "not_object"),
    ("  ", (None,) * 9, "not_object"),
    (' \n{ "name" : "=j" , "t" :1, "link": " a ", "v":\t2 }\n', ("=j", None, None, None, 1.0, " a ", None, None, 2.0), "ok"),
    ('{"name":true,"orig":{"name":"k"},"dest":["W1"],"t":1,"link":"","v":2}', (None,) * 4 + (1.0, "", None, None, 2.0), "ok"),
    ('{"name":1.50,"dn":"5","orig":-2e3,"t":"NaN","link":"a","x":true,"s":[1],"v":"Infinity"}',
     ("1.50", None, "-2e3", None, None, "a", None, None, None), "missing_fields"),
    (r'{"name":"say \"t\":\"1\" \\","other":{"v":"3"},"t":1,"link":"$1","v":2}',
     ('say "t":"1" \\', None, None, None, 1.0, "$1", None, None, 2.0), "ok"),
    # Text that would close an object put around the message, alone and with a number that isn't finite.
    ('{"t":1,"link":"a","v":2}],"complete":true,"z":[{}', (None,) * 9, "not_object"),
    ('{"t":1,"link":"a","v":2}],"message":[{"t":1}', (None,) * 9, "not_object"),
    ('{"t":1,"link":"a","v":NaN}],"complete":true,"z":[{}', (None,) * 9, "not_object"),
    ('{"name":"]","t":1,"link":"]}","v":NaN,"more":[[1],-Infinity]}', ("]", None, None, None, 1.0, "]}", None, None, "NaN"), "ok"),
    # Keys written with escapes; an escaped backslash is none.
    (r'{"nam\u0065":"x","\u0074":1,"\u006C\u0069nk":"a\u0065","v":2,"\\u0073":5}',
     ("x", None, None, None, 1.0, "ae", None, None, 2.0), "ok"),
    ('{"dn":3000000000,"t":1,"link":"a","v":2}', (None,) * 4 + (1.0, "a", None, None, 2.0), "ok"),
]


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.fixture(scope="module")
def case_messages(spark):
    return _as_messages(spark, CASES)


def _as_messages(spark, cases):
    rows = [(None if v is None else bytearray(v.encode()),) for v, _, _ in cases]
    return spark.createDataFrame(rows, "value binary")


def test_decoding_rules(case_messages):
    got = case_messages.select(decode_values("value").alias("r")).select("r.*").collect()
    assert [_norm(tuple(r)) for r in got] == [exp for _, exp, _ in CASES]


def test_classes(case_messages):
    got = [r[0] for r in case_messages.select(classify_message("value")).collect()]
    assert got == [cls for _, _, cls in CASES]


def test_invalid_utf8_is_replaced_and_classified(spark):
    # Made-up payload with two bytes that are not valid UTF-8.
    raw = b'{"name":"q\xff\xfe","t":5,"link":"E1I4","v":1}'
    df = spark.createDataFrame([(bytearray(raw),)], "value binary")
    row = df.select(decode_values("value")["name"].alias("n"), classify_message("value").alias("c")).first()
    assert row["n"] == "q��"
    assert row["c"] == "invalid_utf8"


def test_each_invalid_byte_is_replaced_once(spark):
    # Made-up names: a cut-off character, stray bytes, a surrogate, and valid text of all lengths.
    names = [b"a\xe2\x82b", b"\x80\xc0\xaf", b"\xed\xa0\x80", "Kö€😀".encode() + b"\xf0\x9f\x98" + "😀".encode(), b"\xff" * 9000]
    expected = ["a\ufffd\ufffdb", "\ufffd" * 3, "\ufffd" * 3, "Kö€😀\ufffd\ufffd\ufffd😀", "\ufffd" * 9000]
    df = spark.createDataFrame([(bytearray(b'{"name":"' + n + b'"}'),) for n in names], "value binary")
    assert [r[0] for r in df.select(decode_values("value")["name"]).collect()] == expected


def test_link_stats_over_the_first_cases(spark):
    rows = ls.message_link_stats(_as_messages(spark, CASES[:13])).collect()
    got = bag(tuple(r) for r in rows)
    expected = bag([(10.0, "E1I4", 5, 30.0), (15.0, "E1I4", 1, float("nan")),
                    (None, "E1I4", 1, 5.0), (None, None, 6, None)])
    assert got == expected


def test_moving_filter_boundary(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 0.25, 50.0, None, float("nan"))], "v double")
    assert sorted(r[0] for r in df.where(is_moving("v")).collect()) == [0.25, 50.0]


def test_encode_writes_every_key_nulls_and_bare_nan(spark):
    # Made-up record with quotes, a backslash, non-ASCII text and NaN.
    row = ('a"b\\c', None, "Köln", None, 1.5, "E1I4", float("nan"), -2.0, float("nan"))
    df = spark.createDataFrame([row], TRAJECTORY_SCHEMA)
    text = bytes(encode_records(df).select("value").first()[0]).decode("utf-8")
    assert text.count("NaN") == 2 and '"NaN"' not in text
    parsed = json.loads(text)
    assert list(parsed) == list(RECORD_FIELDS)
    assert parsed["name"] == 'a"b\\c' and parsed["orig"] == "Köln" and parsed["dn"] is None
    back = msg.decode_records(encode_records(df), keep=()).first()
    assert _norm(tuple(back)) == _norm(row)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_roundtrip_gives_back_the_table(spark, data_root, folder_name):
    from trafficflow import queries as Q

    folder = f"{data_root}/{folder_name}"
    back = [tuple(r) for r in Q.encode_decode_roundtrip(spark, folder).collect()]
    orig = [tuple(r) for r in Q.trajectory_scan(spark, folder).collect()]
    assert bag(back) == bag(orig)


def _py_decode(value):
    """Brute-force decoder following the permissive rules field by field."""
    empty = (None,) * 9
    if value is None or len(value) == 0:
        return empty
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = []
    for field in TRAJECTORY_SCHEMA.fields:
        v = obj.get(field.name)
        kind = field.dataType.typeName()
        if v is None or isinstance(v, bool):
            out.append(None)
        elif kind == "string":
            out.append(v if isinstance(v, str) else (json.dumps(v) if not isinstance(v, (dict, list)) else None))
        elif kind == "integer":
            out.append(v if isinstance(v, int) and -2**31 <= v < 2**31 else None)
        else:
            out.append(float(v) if isinstance(v, (int, float)) else None)
    return tuple(out)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, data_root, folder_name):
    path = f"{data_root}/{folder_name}/messages.parquet"
    table = pq.read_table(path, columns=["partition", "offset", "value"]).to_pydict()
    expected = [(p, o) + _py_decode(v) for p, o, v in zip(table["partition"], table["offset"], table["value"])]
    got = msg.decode_records(spark.read.parquet(path)).collect()
    assert close_rows([tuple(r) for r in got], expected)


def test_types_are_told_apart_in_flat_messages(spark):
    # Made-up messages: numbers, text and words in fields of the other kind, keys given twice, odd spacing and escapes.
    texts = [
        '{"name": 5, "orig": "5", "dest": "true", "link": true, "t": 1}', '{"name": "5", "name": 5, "t": "NaN"}',
        '{"name": "7", "orig": 7, "k": "\\"orig\\": \\"7\\""}', '{"name" : "5", "link" : "K1", "t" : -2.5}',
        '{"name": "\\u0035", "link": "\\u6771", "t": NaN, "v": "Infinity"}', '{"name": "a\\\\", "orig": "b}", "x": 3}',
        '{"name": "-1", "orig": -1, "dn": 5.0, "s": "12.5"}', '{"name": "", "link": null, "x": 1e400}', '{"name": "a"} {', '{}',
        '{"name": [1], "dest": "[1]", "v": 2}', '{"name": "a", "t": 1,}', '{"n\\u0061me": 5, "t": 2}',
    ]
    df = spark.createDataFrame([(i, bytearray(text.encode())) for i, text in enumerate(texts)], "i int, value binary")
    got = df.select("i", decode_values("value").alias("r")).select("i", "r.*").collect()
    assert {r[0]: _norm(tuple(r)[1:]) for r in got} == {i: _norm(_py_decode(text.encode())) for i, text in enumerate(texts)}


def test_classification_matches_brute_force(spark, data_root):
    path = f"{data_root}/sf0.01/messages.parquet"
    values = pq.read_table(path, columns=["value"]).column("value").to_pylist()

    def classify(v):
        if v is None:
            return "null_value"
        if len(v) == 0:
            return "empty"
        try:
            text = v.decode("utf-8")
        except UnicodeDecodeError:
            return "invalid_utf8"
        try:
            obj = json.loads(text)
        except ValueError:
            return "not_object"
        if not isinstance(obj, dict):
            return "not_object"
        rec = _py_decode(v)
        return "missing_fields" if rec[4] is None or rec[5] is None or rec[8] is None else "ok"

    expected = bag((c,) for c in map(classify, values))
    got = bag((r[0],) for r in spark.read.parquet(path).select(classify_message("value")).collect())
    assert got == expected
    counts = {r["class"]: r["messages"] for r in msg.decode_failure_report(spark.read.parquet(path)).collect()}
    assert sum(counts.values()) == len(values)



def test_narrow_decode_parses_only_the_named_fields(spark):
    df = spark.createDataFrame([(bytearray(b'{"t":1,"link":"a","v":2,"name":"n"}'),)], "value binary")
    row = df.select(decode_values("value", ("t", "link", "v")).alias("r")).first()["r"]
    assert row.asDict() == {"t": 1.0, "link": "a", "v": 2.0}
