import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, apply_random_edits, generate_words
from tests.support import plan_of, row_order, collect_sorted_rows
from tripwell.llm.substring_dedup import estimate_counts, remove_repeated_passages


def reference_substring_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        words, removed_positions = re.findall(r"[^ \t-\r]+", text), set()
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            if passage in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def generate_corpus():
    rng = random.Random(1)
    passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 50_000)
    texts = [
        generate_words(rng, rng.randint(0, 40)) + apply_random_edits(rng, passage, 1)
        for _ in range(40)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 30),
        passage[:19],
        passage[:20],
        ["same"] * 70,
        passage * 2,
    ]
    doc_ids = rng.sample(range(-(10**15), 10**15), len(texts))
    rows = [
        (doc_id, rng.choice([" ", "\t\n", " \x0b"]).join(words))
        for doc_id, words in zip(doc_ids, texts)
    ]
    return [
        *rows,
        rows[3],
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "é\u00a0ü  x "),
        (None, "no id"),
    ]


@pytest.mark.parametrize("window, row_bits", [(20, 24), (20, 2), (3, 12), (1, 16)])
def test_results_match_brute_force_regardless_of_sketch_width(spark, window, row_bits):
    rows = generate_corpus()
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=window, row_bits=row_bits
    )
    assert collect_sorted_rows(result_df) == sorted(
        reference_substring_dedup(rows, window), key=row_order
    )


def test_many_small_blocks_use_configured_shuffle_partitions(spark):
    rows = generate_corpus()
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), block_bytes=10_000, row_bits=16
    )
    assert result_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_sorted_rows(result_df) == sorted(
        reference_substring_dedup(rows, 20), key=row_order
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_input_with_no_complete_window(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == list(reference_substring_dedup(rows, 20))


def test_texts_are_read_and_shuffled_once(spark, sample_archive):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_archive}/documents.parquet")
    )
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


@given(
    st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(1, 255))),
    st.integers(1, 12),
)
def test_sketch_never_underestimates_counts(entries, row_bits):
    hashes, counts = np.array(entries * 2, np.uint32).reshape(-1, 2).T
    exact_counts = [counts[hashes == hash_value].sum() for hash_value in hashes]
    assert (estimate_counts(hashes, counts, row_bits) >= exact_counts).all()


def test_full_shard_has_low_false_positive_rate():
    hashes = np.random.default_rng(0).integers(0, 2**32, 1_000_000, np.uint32)
    assert (estimate_counts(hashes, np.ones_like(hashes), 24) > 1).mean() < 0.005
