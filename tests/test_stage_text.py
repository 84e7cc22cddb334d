"""Every layout gives back texts that hold line breaks, tabs, backslashes and zeros."""

import pytest

from surgewatch.sources.stage_text import read_lines, write_lines

# Invented texts, each with something that could end a line, a key or a value.
TEXTS = ["plain", "two\nlines", "tab\there", "\r\n", "back\\slash", "\\n", "\\\\n\n", "\\", "0", "\\0", "\\\\0", "00", " ", "é𝄞   x"]


@pytest.mark.parametrize("layout", ["json", "keyed_json", "keyed_text"])
def test_texts_survive(spark, tmp_path, layout):
    if layout == "keyed_text":
        rows = [(t, u) for t, u in zip(TEXTS, reversed(TEXTS), strict=True)]
        schema, key = "uid string, query string", "uid"
    else:
        rows = [(t, u, [(u, t), (None, t)]) for t, u in zip(TEXTS, [None, *TEXTS[1:]], strict=True)]
        schema, key = "uid string, url string, pairs array<struct<url: string, query: string>>", "uid"
    df = spark.createDataFrame(rows, schema)
    write_lines(df, str(tmp_path / "lines"), layout, key)
    assert spark.read.text(str(tmp_path / "lines")).count() == len(rows)
    back = read_lines(spark, str(tmp_path / "lines"), layout, df.schema, key)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_null_url_is_written_as_zero(spark, tmp_path):
    df = spark.createDataFrame([(None, 5)], "url long, n long")
    write_lines(df, str(tmp_path / "keys"), "json")
    assert spark.read.text(str(tmp_path / "keys")).first().value == '{"url":0,"n":5}'
    assert read_lines(spark, str(tmp_path / "keys"), "json", df.schema).first().url is None
