import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    edit_distance,
    apply_random_edits,
    generate_words,
    reference_connected_components,
)
from tests.support import collect_sorted_rows
from tripwell.llm import near_dedup
from tripwell.llm.alignment import banded_edit_distance
from tripwell.llm.components import connected_components
from tripwell.llm.near_dedup import near_duplicate_classes
from tripwell.llm.order_minhash import OrderMinHash
from tripwell.llm.prefix_filter import find_cross_class_pairs, compute_token_prefixes
from tripwell.session import create_small_dataframe

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def reference_similar_pairs(texts):
    kmers = [Counter(zip(*(words[offset:] for offset in range(5)))) for words in texts]
    for left, right in combinations(range(len(texts)), 2):
        overlap = (kmers[left] & kmers[right]).total()
        if 5 * overlap >= 4 * (kmers[left].total() + kmers[right].total() - overlap):
            max_length = max(len(texts[left]), len(texts[right]))
            if 5 * edit_distance(texts[left], texts[right]) <= max_length:
                yield left, right


def generate_near_duplicate_texts():
    """Generate borderline near duplicates, chained edits, shared boilerplate and swapped halves."""
    rng = random.Random(2)
    base, boilerplate, swap_base, chain = (generate_words(rng, 120) for _ in range(4))
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(50)]
    texts += [(chain := apply_random_edits(rng, chain, 2)) for _ in range(25)]
    boilerplate_texts = [
        boilerplate + generate_words(rng, rng.randint(10, 60)) for _ in range(30)
    ]
    texts += [
        *boilerplate_texts,
        *(apply_random_edits(rng, words, 2) for words in boilerplate_texts[:10]),
    ]
    texts += [
        swap_base,
        swap_base[60:] + swap_base[:60],
        *(["again"] * size for size in (30, 34, 90)),
    ]
    rng.shuffle(texts)
    return texts


def get_duplicate_classes(spark, texts, **options):
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    return dict(
        collect_sorted_rows(
            near_duplicate_classes(docs, **options), "doc_id", "class_id"
        )
    )


def test_duplicate_classes_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    expected = reference_connected_components(
        range(len(texts)), reference_similar_pairs(texts)
    )
    assert 20 < len(set(expected.values())) < 90
    assert get_duplicate_classes(spark, texts) == expected


def test_finds_all_similar_pairs_in_skewed_bucket(spark):
    texts = generate_near_duplicate_texts()
    hasher = OrderMinHash(picks=1, tables=1)
    buckets = hasher.sketch(pa.array(map(" ".join, texts))).field("buckets").to_pylist()
    classes = get_duplicate_classes(spark, texts, hasher=hasher)
    same_bucket_pairs = [
        (left, right)
        for left, right in reference_similar_pairs(texts)
        if buckets[left] == buckets[right]
    ]
    assert len(same_bucket_pairs) > 50
    assert all(classes[left] == classes[right] for left, right in same_bucket_pairs)


def test_variants_without_original_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    pair_counts = []
    verify_pairs = near_dedup._verified
    original = generate_words(rng, 80)
    edit_positions = [rng.randrange(4, 76) for _ in range(1500)]
    texts = [
        [*original[:pos], f"new{n}", *original[pos + 1 :]]
        for n, pos in enumerate(edit_positions)
    ]

    def count_and_verify(pairs, **options):
        pair_counts.append(pairs.select("doc_id", "other_id").distinct().count())
        return verify_pairs(pairs, **options)

    # Only variants edited at nearby positions are similar, but they form one connected component.
    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    assert set(get_duplicate_classes(spark, texts).values()) == {0}
    assert len(pair_counts) > 2 and sum(pair_counts) < 50 * len(texts)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long_doc = generate_words(rng, 100_000)
    rows = [
        (1, None),
        (2, " "),
        (3, "Two  words"),
        (4, "two words"),
        (4, "two words"),
        (5, "two"),
    ]
    rows += [
        (None, "two"),
        (7, " ".join(long_doc)),
        (6, " ".join(apply_random_edits(rng, long_doc, 500))),
    ]
    assert collect_sorted_rows(
        near_duplicate_classes(create_documents_df(spark, rows))
    ) == [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (4, 3, False),
        (4, 3, False),
        (5, 5, True),
        (6, 6, True),
        (7, 6, False),
    ]


def test_sketches_are_sensitive_to_order_and_repetition():
    words = generate_words(random.Random(4), 2000)
    texts = [words, words[1000:] + words[:1000], words[:-5], words * 2]
    sketches = OrderMinHash(tables=200).sketch(pa.array(map(" ".join, texts)))
    original, *variants = np.array(sketches.field("buckets").to_pylist())
    swapped_similarity, truncated_similarity, doubled_similarity = (
        (original == variant).mean() for variant in variants
    )
    assert (
        truncated_similarity > 0.9
        and swapped_similarity < 0.25
        and doubled_similarity < 0.25
    )


@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_edit_distance_is_exact_within_limit(left, right, limit):
    distance = edit_distance(left, right)
    actual = banded_edit_distance(np.array(left, int), np.array(right, int), limit)
    assert actual == (distance if distance <= limit else None)


def test_prefix_filter_excludes_boilerplate_and_same_class_pairs(spark):
    same_class_docs = [(doc_id, 0, range(40)) for doc_id in range(200)]
    boilerplate_docs = [
        (doc_id, doc_id, [*range(40), *range(doc_id * 100, doc_id * 100 + 12)])
        for doc_id in range(200, 400)
    ]
    similar_docs = [(400, 400, range(-50, -10)), (401, 401, range(-51, -10))]
    rows = [
        (*ids, len(tokens), token)
        for *ids, tokens in same_class_docs + boilerplate_docs + similar_docs
        for token in tokens
    ]
    tokens_df = create_small_dataframe(
        spark, rows, "doc_id long, class_id long, size long, token long"
    )
    prefixes_df = compute_token_prefixes(tokens_df, Fraction(4, 5))
    assert set(
        collect_sorted_rows(find_cross_class_pairs(prefixes_df, prefixes_df))
    ) == {(401, 400)}


@pytest.mark.parametrize("links_per_task", [150, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(200)] + [
        (999, node) for node in range(300, 500)
    ]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)]
    edges_df = create_small_dataframe(spark, edges, "one long, other long").repartition(
        4
    )
    actual = connected_components(edges_df, links_per_task=links_per_task).collect()
    expected = reference_connected_components(range(1000), edges).items()
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected if node != root
    ]
