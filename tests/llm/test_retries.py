"""Verify that results are unchanged when a task fails after producing output and is retried."""

import random

import pytest
from pyspark import TaskContext

from tests.llm.corpus import create_documents_df, apply_random_edits, generate_words
from tests.support import collect_sorted_rows
from tripwell.llm.exact_dedup import exact_copy_groups
from tripwell.llm.mixing import mix_sources
from tripwell.llm.near_dedup import near_duplicate_classes
from tripwell.llm.queries import packing_plan
from tripwell.llm.substring_dedup import remove_repeated_passages


@pytest.mark.parametrize(
    "operator",
    [
        exact_copy_groups,
        near_duplicate_classes,
        remove_repeated_passages,
        mix_sources,
        packing_plan,
    ],
)
def test_results_are_independent_of_retries_and_partitioning(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    rng = random.Random(0)
    originals = [generate_words(rng, 150) for _ in range(10)]
    texts = (
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randint(0, 1)))
        for _ in range(60)
    )
    docs = create_documents_df(
        spark,
        [(doc_id, text, "ab"[doc_id < 9]) for doc_id, text in enumerate(texts)],
        "source",
    )
    flaky_df = docs.repartition(2).mapInArrow(fail_first_attempt, docs.schema)
    assert collect_sorted_rows(operator(flaky_df)) == collect_sorted_rows(
        operator(docs)
    )
