from pyspark.sql.functions import coalesce, lit

from tests.llm.corpus import sort_rows
from tickflow.llm.rows import repeat_rows, row_key


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark):
    docs = spark.range(0, 3000, numPartitions=3).selectExpr(
        "if(id < 2, id, NULL) AS doc_id",
        "'the same text' AS text",
        "map('origin', 9 - id % 5) AS extra",
    )
    copy_counts = docs.select(
        row_key().alias("row"), coalesce("doc_id", lit(2)).alias("copies")
    ).distinct()
    result = repeat_rows(docs, row_key(), copy_counts)

    assert sort_rows(result.select("doc_id", "extra.origin")) == sort_rows(
        [(1, 8), (None, 5), (None, 5)]
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "Window" not in plan
