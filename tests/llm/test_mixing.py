import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import create_documents_df
from tests.support import settings
from tripwell.llm.mixing import mix_sources, poisson_quantile
from tripwell.session import create_small_dataframe

SOURCES = ["web"] * 3200 + ["books"] * 800 + [None] * 200


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(SOURCES)],
        "source",
    )


def get_source_proportions(mixed_df):
    source_counts = dict(mixed_df.groupBy("document.source").count().collect())
    return {
        source: num_rows / len(SOURCES) for source, num_rows in source_counts.items()
    }


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean, level):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > level)

    cases = list(
        product(
            [1e-9, 0.3, 1.0, 7.5, 499.0, 501.0, 20_000.0], [1e-6, 0.3, 0.9, 0.999999]
        )
    )
    df = create_small_dataframe(
        spark, [*cases, (0.0, 0.999)], "mean double, level double"
    )
    result_rows = df.select(poisson_quantile(col("mean"), col("level"))).collect()
    assert [row[0] for row in result_rows] == [
        *(reference_quantile(*case) for case in cases),
        0,
    ]


def test_source_proportions_match_target_weights(docs):
    mixed_df = mix_sources(docs, {"web": 1, "books": 3, "absent": 5}, epochs=2)
    assert get_source_proportions(mixed_df) == pytest.approx(
        {"web": 0.5, "books": 1.5}, rel=0.06
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs):
    expected = {"web": 4 / 7, "books": 2 / 7, None: 1 / 7}
    assert get_source_proportions(mix_sources(docs)) == pytest.approx(expected, rel=0.1)


def test_shuffle_order_is_global_and_depends_only_on_seed(spark, docs):
    def collect_shuffle_order(df, seed):
        return (
            mix_sources(df, seed=seed)
            .select("shuffle_key", "document.doc_id")
            .collect()
        )

    baseline = collect_shuffle_order(docs, 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_shuffle_order(docs.repartition(5), 0)
            == baseline
            == sorted(baseline)
        )
    assert [row.doc_id for row in collect_shuffle_order(docs, 1)] != [
        row.doc_id for row in baseline
    ]


def test_tiny_source_is_fully_upsampled(spark):
    rows = [(1, "long " * 2000, "large"), (2, None, "tiny")]
    mixed_rows = mix_sources(
        create_documents_df(spark, rows, "source"), {"tiny": 1}
    ).collect()
    assert sorted(row.copy for row in mixed_rows) == list(range(mixed_rows[0].copies))
    assert len(mixed_rows) == pytest.approx(10_002, rel=0.05)


def test_preserves_all_columns_for_edge_case_rows(spark):
    docs = create_documents_df(
        spark, [(None, "a", None), (1, None, None), (1, None, None)], "source"
    )
    mixed_df = mix_sources(docs, epochs=30)
    assert mixed_df.select("document.*").columns == docs.columns
    row_counts = Counter(mixed_df.select("document.doc_id", "copies").collect())
    assert {
        doc_id: num_rows / copies for (doc_id, copies), num_rows in row_counts.items()
    } == {None: 1, 1: 2}


def test_empty_input_missing_source_and_negative_weight(spark, docs):
    assert mix_sources(create_documents_df(spark, [], "source")).count() == 0
    assert mix_sources(docs, {"absent": 1}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})
