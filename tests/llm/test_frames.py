"""Test joins on the document key when one heavily duplicated row skews the table."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from airshed.llm import frames
from airshed.llm.substring_dedup import remove_repeated_words
from airshed.llm.suffix_dedup import remove_repeated_bytes
from airshed.operators.skew import ROWS_PER_TASK_SETTING
from airshed.session import settings
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text

SMALL_TASK_SETTINGS = {
    ROWS_PER_TASK_SETTING: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def docs(spark):
    text = generate_text(random.Random(0), 60)
    input_rows = [*[(None, text)] * 400, (7, f"before {text} after"), *EDGE_CASE_DOCS]
    return spark.createDataFrame(input_rows, "doc_id long, text string").repartition(8)


def test_join_preserves_row_count_and_spreads_hot_key_across_partitions(spark, docs):
    keyed_df = docs.select(*frames.document_key())
    counts_df = keyed_df.groupBy(*frames.DOCUMENT_KEY_COLUMNS).count()
    with settings(spark, SMALL_TASK_SETTINGS):
        joined_df = frames.join_documents(
            keyed_df, counts_df, "inner", frames.find_hot_documents(keyed_df)
        )
        actual = joined_df.select("count", spark_partition_id()).collect()
    assert joined_df.columns == counts_df.columns and len(actual) == docs.count()
    assert (
        len({partition_id for row_count, partition_id in actual if row_count == 400})
        > 2
    )


@pytest.mark.parametrize(
    ("remove", "length"), [(remove_repeated_bytes, 200), (remove_repeated_words, 20)]
)
def test_splitting_hot_keys_does_not_change_results(spark, docs, remove, length):
    baseline = rows(remove(docs, length), "doc_id", "text", "n_removed")
    with settings(spark, SMALL_TASK_SETTINGS):
        assert rows(remove(docs, length), "doc_id", "text", "n_removed") == baseline
    assert sum(n_removed > 0 for _, _, n_removed in baseline) > 0
