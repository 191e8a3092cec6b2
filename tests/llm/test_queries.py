import pytest
from pyspark.sql.functions import col, when

from tests.sql_checks import assert_matches_sql
from tests.support import collect_sorted_rows
from tripwell.llm import queries


@pytest.mark.parametrize(
    "query, statement, free_columns",
    [
        (queries.exact_copies, "exact_copies", ()),
        (queries.repeated_passages, "repeated_passages", ()),
        (queries.license_findings, "base_license_findings", ("labels", "score")),
    ],
)
def test_query_matches_reference_sql(
    spark, sample_archive, query, statement, free_columns
):
    result_df = query(spark, str(sample_archive)).drop(*free_columns)
    assert_matches_sql(result_df, sample_archive, queries.load_expected_sql(statement))


@pytest.fixture(scope="module")
def misleading_folder(spark, sample_archive, tmp_path_factory):
    """Copy of the sample corpus with corrupted labels and languages for held-out documents."""
    output_dir = tmp_path_factory.mktemp("misleading")
    for table, column, corrupted_value in [
        ("documents", "lang", "xx"),
        ("labels", "toxic", 1),
    ]:
        corrupted_column = when(queries.held_out(), corrupted_value).otherwise(
            col(column)
        )
        corrupted_df = queries.read_table(spark, str(sample_archive), table).withColumn(
            column, corrupted_column
        )
        corrupted_df.write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query, table, right, accuracy",
    [
        (queries.language_predictions, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_archive, misleading_folder, query, table, right, accuracy
):
    result_df = query(spark, str(sample_archive))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        query(spark, misleading_folder)
    )
    ground_truth_df = queries.read_table(spark, str(sample_archive), table)
    held_out_df = result_df.where("held_out").join(ground_truth_df, "doc_id")
    assert held_out_df.selectExpr(f"avg(int({right}))").first()[0] >= accuracy
