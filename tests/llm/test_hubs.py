"""Spark splits the rows of one very frequent value over tasks, and the rows stay right."""

import pytest

from kvforge.llm.near_copies import near_groups
from kvforge.llm.url_rules import judge_pages
from kvforge.llm.warc import mark_revisits

# Partitions count as skewed from a few kilobytes, and joins shuffle.
SETTINGS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
}
COPIES = 20_000


@pytest.fixture()
def splitting(spark):
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def rows_of_split_join(df):
    rows = df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    return rows


def test_copies_of_one_text(splitting):
    docs = splitting.range(COPIES, numPartitions=8).selectExpr("id AS doc_id", "if(id % 100 = 7, concat('text ', id), 'one text') AS text")
    groups = {r.doc_id: r.component_id for r in rows_of_split_join(near_groups(docs))}
    assert len(groups) == COPIES and all(groups[n] == 0 for n in range(COPIES) if n % 100 != 7)


def test_pages_of_one_address(splitting):
    pages = splitting.range(COPIES, numPartitions=8).selectExpr(
        "id AS page_id", "if(id % 100 = 7, concat('http://b.com/', id), 'http://a.net/x') AS url", "'' AS html"
    )
    rules = splitting.createDataFrame([("a.net", "/x", "block")], "host string, path string, action string")
    verdicts = {r.page_id: r.verdict for r in rows_of_split_join(judge_pages(pages, rules))}
    assert verdicts == {n: "allow" if n % 100 == 7 else "block" for n in range(COPIES)}


def test_one_page_stored_often(splitting):
    pages = splitting.range(COPIES, numPartitions=8).selectExpr(
        "id AS page_id", "'' AS url", "repeat(if(id % 100 = 7, concat('page ', id), 'one page'), 20) AS html"
    )
    first = {r.page_id: r.refers_to for r in rows_of_split_join(mark_revisits(pages).select("page_id", "refers_to"))}
    assert first == {n: None if n % 100 == 7 or n == 0 else 0 for n in range(COPIES)}
