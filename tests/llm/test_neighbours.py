"""Test pairing each document with the next in ID order, using a sorted list as the reference."""

import random

import pytest
from pyspark.sql.functions import col

from leaksift.llm.neighbours import with_next_document
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("count", [0, 1, 2, 700])
def test_pairs_each_document_with_its_successor(spark, many_partitions, count):
    rng = random.Random(count)
    ids = sorted(
        [2**63 - 1, -(2**63), *rng.sample(range(-5000, 5000), 698)][:count],
        reverse=True,
    )
    records = [
        (doc_id, rng.choice([*EDGE_CASE_TEXTS, f"text {doc_id}"])) for doc_id in ids
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*records, (None, "no id")]), "block", "next_text"
    ).repartition(3)
    paired = with_next_document(
        docs, ["text", "twin"], derive=lambda df: df.withColumn("twin", col("doc_id"))
    )
    assert "SinglePartition" not in get_physical_plan(paired)
    expected = [
        (*record, "mine", *next_record)
        for record, next_record in zip(records, records[1:] + records[:1])
    ]
    assert_rows_equal(
        filter_and_drop_conflicting_columns(paired).select(
            "doc_id", "text", "block", "next_twin", "next_text"
        ),
        expected,
    )
