"""Tests for filtering rows by keep/drop decisions and for connected components."""

from tagtide.llm.columns import document_key
from tagtide.llm.components import connected_components
from tagtide.llm.selection import filter_by_decisions
from tests.llm.support import sort_rows, documents


def test_filters_rows_by_content_when_ids_are_duplicated(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, None), (None, None)]
    )
    decision_rows = [(1, "a", True), (1, "b", False), (2, "c", True), (2, "c", False)]
    decisions_df = spark.createDataFrame(
        decision_rows, "doc_id bigint, text string, kept boolean"
    )
    filtered_df = filter_by_decisions(
        docs_df, document_key(), decisions_df.withColumn("record_key", document_key())
    )
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in filtered_df.collect()) == [
        (1, "a"),
        (2, "c"),
        *[(None, None)] * 2,
    ]


def test_components_of_path_and_star_graphs_with_few_edges_per_task(spark):
    path = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*path, *star, (-5, -6), (-6, -5)], "left bigint, right bigint"
    )
    groups = {}
    for vertex, component in connected_components(
        edges_df, links_per_task=40
    ).collect():
        groups.setdefault(component, []).append(vertex)
    assert all(component in members for component, members in groups.items())
    assert sorted(map(sorted, groups.values())) == [
        [-6, -5],
        [*range(401)],
        [*range(1000, 1300)],
    ]
