"""Metadata is read as strict JSON objects."""

import pytest

from imageframe.plans.collections import parse_meta


@pytest.mark.parametrize("text, expected", [
    ('{"a":"b"}', {"a": "b"}), ('\n {"a":"b"} ', {"a": "b"}), ('{"a":"b"} junk', None), ("{'a':'b'}", None),
    ('["a"]', None), ('{"a":', None), (None, None),
    ('{"a":"b"} {"c":"d"}', None), ('{"a":"b"}, {"c":"d"}', None), ('{"a":"1","b":"2","a":"3"}', {"a": "3", "b": "2"}), ("{}", {}),
    ('{"a":"b"}] {"c":"d"}', None), ('{"a":NaN}', None), ('{"a":"b"},{"end":"1"}] {"c":"d"}', None), ('{"a":null}', {"a": None}),
])
def test_parse_meta(spark, text, expected):
    row = spark.createDataFrame([(text,)], "meta string").select(parse_meta("meta").alias("m")).first()
    assert row.m == expected
