"""Field splitting, typed values and legacy coercion on hand-made lines."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideway.functions.fields import join_fields, quote_field, resolve_nulls, split_quoted
from tideway.functions.values import legacy_int, typed_value
from tideway.operators.records import decode_compat, decode_typed
from tideway.sources.catalog import CatalogColumn

SCHEMA = [CatalogColumn(1, "id", "BIGINT"), CatalogColumn(2, "name", "VARCHAR"), CatalogColumn(3, "amount", "DECIMAL")]

# Decoding cases: the message, typed values, whether _bad is set, legacy values.
CASES = [
    ("1,Ada,12.50", (1, "Ada", Decimal("12.5")), False, (1, "Ada", 12)),
    ('2,"Doe, J",-6.55', (2, "Doe, J", Decimal("-6.55")), False, (2, '"Doe', None)),
    ("3,Bo", (3, "Bo", None), True, (3, "Bo", None)),
    ("4,Cy,1.00,extra", (4, "Cy", Decimal("1")), True, (4, "Cy", 1)),
    ("x,Di,2.00", (None, "Di", Decimal("2")), True, (None, "Di", 2)),
    ("3000000000,Ed,0.99", (3000000000, "Ed", Decimal("0.99")), False, (None, "Ed", 0)),
    ('7,"",\\N', (7, "", None), False, (7, '""', None)),
]


def _records(spark, lines):
    rows = [("t", 0, i, bytearray(line.encode())) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_typed_and_legacy_decoding(spark):
    recs = _records(spark, [c[0] for c in CASES])
    typed = {r.offset: r for r in decode_typed(recs, SCHEMA, keep=["offset"]).collect()}
    legacy = {r.offset: r for r in decode_compat(recs, SCHEMA, keep=["offset"]).collect()}
    for i, (line, values, bad, compat) in enumerate(CASES):
        row = typed[i]
        got = (row.id, row.name, None if row.amount is None else row.amount.normalize())
        want = (values[0], values[1], None if values[2] is None else values[2].normalize())
        assert got == want, line
        assert (row._bad is not None) == bad, line
        assert (row._bad == line) if bad else True
        old = legacy[i]
        assert (old.id, old.name, old.amount) == compat, line


def test_quoting_rules(spark):
    lines = ['a,"b', '"a""', '"abc"def,ghi', 'ab"c,d', '"a,b",c', "", "a,", '"",x', '"say ""hi""",x']
    df = spark.createDataFrame([(x,) for x in lines], "v string").select("v", split_quoted(F.col("v")).alias("p"))
    got = {r.v: (r.p.fields, r.p.well_quoted) for r in df.collect()}
    assert got['a,"b'] == (["a", "b"], False)
    assert got['"a""'] == (['a"'], False)
    assert got['"abc"def,ghi'] == (["abcdef", "ghi"], True)
    assert got['ab"c,d'] == (['ab"c', "d"], True)
    assert got['"a,b",c'] == (["a,b", "c"], True)
    assert got[""] == ([""], True)
    assert got["a,"] == (["a", ""], True)
    assert got['"",x'] == (["", "x"], True)
    assert got['"say ""hi""",x'] == (['say "hi"', "x"], True)


def test_typed_values_are_strict(spark):
    texts = ["12", "-7", "+5", " 7", "1e3", "2147483648", "", None, "12.5", "0939"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", *[typed_value(F.col("t"), k)[i].alias(f"{k}{i}") for k in ("INTEGER", "DECIMAL")
                           for i in (0, 1)]).collect()
    by = {r.t: r for r in out}
    assert by["12"].INTEGER0 == 12 and by["12"].INTEGER1
    assert by["-7"].INTEGER0 == -7
    assert by["+5"].INTEGER0 is None and not by["+5"].INTEGER1
    assert by[" 7"].INTEGER0 is None and not by[" 7"].INTEGER1
    assert by["1e3"].DECIMAL0 is None and not by["1e3"].DECIMAL1
    assert by["2147483648"].INTEGER0 is None and not by["2147483648"].INTEGER1
    assert by[""].INTEGER0 is None and by[""].INTEGER1
    assert by[None].INTEGER0 is None and by[None].INTEGER1
    assert by["12.5"].INTEGER0 is None and by["12.5"].DECIMAL0 == Decimal("12.5")
    assert by["0939"].INTEGER0 == 939


def test_legacy_int(spark):
    texts = {"-6.55": -6, "3000000000": None, "12.9": 12, "+5": 5, " 7 ": 7, "1e3": None, "0x1A": None,
             "\\N": None, "": None, "-2147483648.9": -2147483648}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", legacy_int(F.col("t")).alias("i"))
    assert {r.t: r.i for r in df.collect()} == texts


text = st.text(alphabet=st.sampled_from(list('ab ,"\\N\ré€')), max_size=8)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=5))
def test_quote_then_split_round_trips(spark, values):
    df = spark.createDataFrame([(values,)], "vals array<string>")
    line = join_fields(F.transform("vals", lambda f: quote_field(f, ",", also_line_breaks=True)), ",", null_as="\\N")
    parsed = resolve_nulls(split_quoted(line).getField("fields"))
    row = df.select(parsed.alias("back"), split_quoted(line).getField("well_quoted").alias("ok")).first()
    assert row.ok
    assert row.back == [None if v == "\\N" else v for v in values]
