"""Documents and files at the edge of what is accepted; all input is made up for these tests."""

import pytest

from parlake.functions.json import parse_valid, struct_from_paths, with_validity
from parlake.operators.graph import ancestors, connected_components
from parlake.plans.flatten import flatten_amendment_cosigners
from parlake.sources.csv_text import parse_csv_files


def test_deeply_nested_documents_are_valid(spark):
    deep = '{"a":' + "[" * 1100 + "]" * 1100 + "}"
    docs = spark.createDataFrame([("deep", deep), ("cut", deep[:-1]), ("two", "{} {}")], "member string, content string")
    assert {r.member: r.valid for r in with_validity(docs).collect()} == {"deep": True, "cut": False, "two": False}


def test_a_document_is_parsed_once(spark):
    docs = spark.createDataFrame([("m", '{"a": "1", "b": {"c": 2}}')], "member string, content string")
    parsed = parse_valid(docs, struct_from_paths([("a",), ("b", "c")]), ["member"]).select("member", "doc.a", "doc.b.c")
    assert parsed.first() == ("m", "1", "2")
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_a_header_without_records_is_checked(spark):
    files = spark.createDataFrame([("f.csv", "A,B\n", None)], "path string, content string, landed_at timestamp")
    assert parse_csv_files(files, ["A"], ["A"]).count() == 0
    with pytest.raises(Exception, match="has no column 'C'"):
        parse_csv_files(files, ["A", "C"], ["C"]).collect()


def test_long_chains(spark):
    chain = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(300)], "src string, dst string")
    assert {r.label for r in connected_components(chain).collect()} == {"000"}
    short = chain.where("src >= '292'").toDF("child", "parent")
    assert {(r.ancestor, r.depth) for r in ancestors(short).where("uid = '292'").collect()} == {(f"{293 + i}", i + 1) for i in range(8)}


@pytest.mark.parametrize("node, want", [
    ('"PA1"', ["PA1"]), ('"[1]"', ["[1]"]), ('["PA1",null,"PA1"]', ["PA1", None, "PA1"]), ("[]", []), ("null", []), ('{"k":1}', ['{"k":1}']),
    ('{"k":1,"k":2}', ['{"k":1,"k":2}']), ('["PA1",{"k":1,"k":2},null]', ["PA1", '{"k":1,"k":2}', None])])
def test_cosigner_shapes(spark, node, want):
    doc = '{"amendement":{"uid":"A","signataires":{"cosignataires":{"acteurRef":%s}}}}' % node
    docs = spark.createDataFrame([("json/a/b/c.json", doc, None)], "member string, content string, landed_at timestamp")
    assert [r.acteurRef for r in flatten_amendment_cosigners(docs).collect()] == want
