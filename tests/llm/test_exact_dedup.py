import hashlib
import re

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import create_documents_df
from tests.support import row_order, collect_sorted_rows
from tripwell.llm.exact_dedup import drop_exact_duplicates, exact_copy_groups

EDGE_CASE_ROWS = [
    (7, "a  b\tc"),
    (3, "a\r\n b \x0b\x0cc"),
    (4, " a b c"),
    (5, "a\u00a0b c"),
    (6, "A b c"),
    (8, None),
    (-9, ""),
    (10, "\n"),
    (11, "twice"),
    (11, "twice"),
    (None, "a b c"),
    (12, "long " * 200_000),
    (13, "long\n" * 200_000),
    *((100 + i, ("hot text", "hot-text")[i % 2]) for i in range(300)),
]


def reference_exact_dedup(rows):
    normalized_rows = [
        (doc_id, re.sub(r"[ \t-\r]+", " ", text or ""))
        for doc_id, text in rows
        if doc_id is not None
    ]
    for doc_id, text in normalized_rows:
        matching_ids = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield doc_id, min(matching_ids), len(matching_ids), doc_id == min(
            matching_ids
        ), digest


def test_duplicate_groups_match_brute_force(spark):
    groups_df = exact_copy_groups(create_documents_df(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(groups_df) == sorted(
        reference_exact_dedup(EDGE_CASE_ROWS), key=row_order
    )


@pytest.mark.parametrize("rows_per_salt", [1, 1000])
def test_hash_collisions_do_not_merge_groups(spark, rows_per_salt):
    groups_df = exact_copy_groups(
        create_documents_df(spark, EDGE_CASE_ROWS),
        rows_per_salt=rows_per_salt,
        digest=lambda text: length(text) % 2,
    )
    expected = sorted(
        (row[:4] for row in reference_exact_dedup(EDGE_CASE_ROWS)), key=row_order
    )
    assert collect_sorted_rows(groups_df.drop("digest")) == expected


def test_keeps_one_complete_row_per_group(spark):
    rows = [
        (2, "a\nb"),
        (5, "a b"),
        (5, "own text"),
        (6, "twice"),
        (6, "twice"),
        (None, "a b"),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(
        set(rows), key=row_order
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_copy_groups(create_documents_df(spark, [])).count() == 0
