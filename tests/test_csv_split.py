"""The JVM-side CSV split against a plain Python tokenizer, over whole lines."""

import pytest
from pyspark.sql import functions as F

from dimloom.functions.csv import csv_field_count, csv_fields, csv_raw_fields
from dimloom.sources.tables import read_table


def python_split(line: str) -> list:
    """Fields of ``line``: a field starting with a quote that closes right
    before a comma or the line end is quoted ("" is one quote); anything
    else runs to the next comma.  Empty values are None."""
    fields, i, n = [], 0, len(line)
    while True:
        value = None
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                value, i = "".join(buf), j
        if value is None:
            k = line.find(",", i)
            k = n if k < 0 else k
            value, i = line[i:k], k
        fields.append(value if value != "" else None)
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def spark_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    raw = csv_raw_fields(F.col("line"))
    return [(r.n, r.f) for r in df.select(csv_field_count(raw).alias("n"), csv_fields(raw).alias("f")).collect()]


# Made-up lines with quoting edge cases.
ODD_LINES = [
    'a,b,c', ',,', '"",x', '""""', '"a,b",c', '"a""b",c', '"open,quote', 'mid"dle,x', '"ab"c,d',
    '"a"",b', ' "q" ,x', '"x"', ',', '"","",""', 'é,"ü,ß",😀', '"line', '"a"b"', '"",', '"a""",b',
]


def test_handmade_lines(spark):
    got = spark_split(spark, ODD_LINES)
    want = [(len(python_split(x)), python_split(x)) for x in ODD_LINES]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_line_of_the_tables(spark, tables_root, folder):
    lines = [r.line for r in read_table(spark, f"{tables_root}/{folder}", "visit_lines").select("line").collect()]
    got = spark_split(spark, lines)
    for line, (n, fields) in zip(lines, got):
        want = python_split(line)
        assert (n, fields) == (len(want), want), line


def test_a_quoted_field_may_be_very_long(spark):
    # A made-up pasted value.
    value = 'long, "quoted" text ' * 10_000
    line = f'1,"{value.replace(chr(34), chr(34) * 2)}",x'
    row = spark.createDataFrame([(line,)], "line string").select(csv_fields(csv_raw_fields("line")).alias("f")).first()
    assert row.f == ["1", value, "x"]
