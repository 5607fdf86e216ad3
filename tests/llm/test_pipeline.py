from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from roadtally.llm import fingerprints, licenses, quality_rules, queries, queries_sql
from tests.llm.corpus import collect_row_counts, create_documents_df, get_physical_plan


def write_tables(spark, output_dir, docs_df, labels):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


@pytest.mark.parametrize(
    "operator",
    [quality_rules.apply_rules, fingerprints.add_fingerprints, licenses.scan_licenses],
)
def test_expression_operators_avoid_python_udfs_and_shuffles(spark, data_dir, operator):
    plan = get_physical_plan(
        operator(spark.read.parquet(f"{data_dir}/documents.parquet")).filter(
            F.col("doc_id") > 5
        )
    )
    assert "GreaterThan(doc_id,5)" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["near_duplicate_classes", "archived_pages"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        assert collect_row_counts(query(spark, data_dir)) == Counter(
            connection.execute(sql).fetchall()
        )
