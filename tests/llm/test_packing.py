import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, generate_words
from tests.support import row_order, collect_sorted_rows
from tripwell.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tripwell.llm.tokenization import ID_TYPE, tokenize_documents, tokenizer_file
from tripwell.session import create_small_dataframe

PIECES_SCHEMA = "doc_id long, piece int, length long, rank string, offset string"


def reference_bin_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        if candidates := [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]:
            pair = max(candidates, key=lambda pair: (sum(pair), pair[1]))
            remaining = Counter([*unpacked, current_bin.pop()]) - Counter(pair)
            current_bin, unpacked = [*current_bin, *pair], sorted(
                remaining.elements(), reverse=True
            )
        yield Counter(current_bin)


def get_planned_bins(lengths, capacity):
    runs = best_two_fit(Counter(lengths), capacity)
    return [bin_contents for bin_contents, num_bins in runs for _ in range(num_bins)]


def generate_edge_case_rows():
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, rng.randint(1, 200))) for _ in range(40)]
    texts += [
        None,
        "",
        " \n",
        "It's  ΟΔΟΣ e\u0301 \u0301x\u00a0y\x1cz 😀 <|endoftext|>!",
        "a " * 63,
    ]
    texts += ["a\x7f \x7f b", "x" * 5000, " ".join(generate_words(rng, 30_000))]
    return [*enumerate(texts), (None, "a"), (0, texts[0])]


@given(st.lists(st.integers(1, 20), max_size=50))
def test_plan_matches_sequential_bin_packing(lengths):
    assert get_planned_bins(lengths * 2, 20) == list(
        reference_bin_packing(lengths * 2, 20)
    )


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert get_planned_bins([4, 4, 3, 3, 3, 3], 10) == [Counter([4, 3, 3])] * 2


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_tokenizer_output(spark, name, word_by_word):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = []
    for doc_id, text in generate_edge_case_rows():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece, start in enumerate(range(0, len(token_ids), 64)):
            piece_tokens = token_ids[start : start + 64]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    docs = create_documents_df(spark, generate_edge_case_rows())
    pieces_df = tokenize_documents(
        docs, tokenizer_file(name), max_length=64, word_by_word=word_by_word
    )
    assert collect_sorted_rows(pieces_df) == sorted(expected, key=row_order)


def test_pieces_round_trip_through_packed_sequences(spark):
    docs = create_documents_df(spark, generate_edge_case_rows())
    pieces_df = tokenize_documents(
        docs, tokenizer_file("word_bpe_49k.json"), max_length=256
    )
    packed_df = pack_pieces(pieces_df, capacity=256)
    packed_rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert collect_sorted_rows(packed_df, *pieces_df.columns) == collect_sorted_rows(
        pieces_df
    )
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
    actual_bins = [
        Counter(row.length for row in packed_rows if row.sequence_id == sequence_id)
        for sequence_id in range(len(sequences))
    ]
    assert actual_bins == get_planned_bins([row.length for row in packed_rows], 256)


def test_duplicate_rows_get_distinct_positions(spark):
    pieces_df = create_small_dataframe(
        spark, [(1, 0, 3, "kept", "replaced")] * 7, PIECES_SCHEMA
    ).repartition(3)
    positions = collect_sorted_rows(
        pack_pieces(pieces_df, capacity=10), "sequence_id", "offset", "rank"
    )
    assert positions == [(i // 3, i % 3 * 3, "kept") for i in range(7)]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(1, 0, length, None, None)], PIECES_SCHEMA),
            capacity=10,
        )
