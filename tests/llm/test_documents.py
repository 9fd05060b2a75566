"""Tests that annotations are matched to their documents regardless of the join strategy."""

from pyspark.sql import functions as F

from dispense_recon.llm.documents import (
    KEY,
    split_by_annotations,
    join_annotations,
    wrapped,
)
from dispense_recon.llm.tasks import settle
from tests.comparing import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_unique_text

OUTPUT_COLUMNS = ("doc.doc_id", "doc.text", "length")


def test_split_preserves_all_rows_and_joins_few_unannotated_rows(spark):
    docs_df = documents(
        spark,
        [*((n, make_unique_text(n, 5)) for n in range(500)), *EDGE_CASE_DOCUMENTS],
    )
    selected_df = wrapped(docs_df).where("doc.doc_id IS NULL OR doc.doc_id % 10 = 1")
    annotations_df = selected_df.select(
        *KEY, F.length("doc.text").alias("length")
    ).distinct()
    annotations_df = settle(annotations_df, "findings")
    expected = to_sorted_rows(
        join_annotations(docs_df, annotations_df).select(*OUTPUT_COLUMNS)
    )

    joined_df, unmatched_df = split_by_annotations(docs_df, annotations_df)
    assert (
        to_sorted_rows(
            joined_df.unionByName(unmatched_df, allowMissingColumns=True).select(
                *OUTPUT_COLUMNS
            )
        )
        == expected
    )
    assert joined_df.count() <= selected_df.count() + 5
