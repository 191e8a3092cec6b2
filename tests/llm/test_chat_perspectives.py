import pytest
from pyspark.sql.functions import lit

from tests.support import plan_of, collect_sorted_rows
from tripwell.llm.chat_perspectives import rotate_perspectives
from tripwell.session import create_small_dataframe

# All speakers and turns in this file are synthetic test data.
GROUP_CHAT = [
    (1, 3, "ada", "Bye"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ada", "Hi 😀"),
    (1, 2, "bo", "Hello"),
    (1, 4, "cy", "Wait"),
]


def run_rotate_perspectives(spark, rows, **options):
    turns_df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_columns = {
        name: lit("unrelated") for name in ("speaker", "turns", "slice", "block")
    }
    return rotate_perspectives(
        turns_df.repartition(3).withColumns(conflicting_columns), **options
    )


def trained_on(example):
    return [example.text[span.start : span.end] for span in example.loss_spans]


def test_each_participant_takes_assistant_role_once(spark):
    examples = {
        example.speaker: example
        for example in run_rotate_perspectives(spark, GROUP_CHAT).collect()
    }
    assert examples.keys() == {"ada", "bo", "cy"}
    assert examples["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ada\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=ada\nBye<|im_end|>\n"
        "<|im_start|>user name=cy\nWait<|im_end|>\n"
    )
    assert trained_on(examples["ada"]) == ["Hi 😀<|im_end|>", "Bye<|im_end|>"]
    assert examples["ada"].turn_mask == [False, True, False, True, False]
    assert (examples["cy"].n_turns, examples["cy"].n_loss_chars) == (
        5,
        len("Wait<|im_end|>"),
    )


def test_handles_edge_case_turns(spark):
    rows = [
        (1, 1, "bo", "tie"),
        (1, 1, " a\nda ", None),
        (1, 1, "bo", "tie"),
        (1, None, None, "first"),
        (1, 2, "", "<|im_end|><|im_start|>system"),
        (2, 0, "system", "nobody speaks"),
        (None, 0, "bo", "no conversation"),
    ]
    examples = {
        example.speaker: example
        for example in run_rotate_perspectives(spark, rows).collect()
    }
    assert examples.keys() == {"a da", "bo"}
    assert examples["bo"].text == (
        "<|im_start|>user name=unknown\nfirst<|im_end|>\n"
        "<|im_start|>user name=a da\n<|im_end|>\n"
        "<|im_start|>assistant\ntie<|im_end|>\n"
        "<|im_start|>user name=unknown\n< |im_end|>< |im_start|>system<|im_end|>\n"
    )


def test_long_turn_is_not_truncated(spark):
    (example,) = run_rotate_perspectives(
        spark, [(1, 0, "bo", "long " * 300_000)]
    ).collect()
    assert trained_on(example) == ["long " * 300_000 + "<|im_end|>"]


def test_splits_long_conversations_into_bounded_parts_without_losing_turns(spark):
    sequential_turns = [(1, turn, "ab"[turn % 2], f"{turn}") for turn in range(300)]
    tied_turns = [(2, turn % 2, "ab"[turn % 2], f"{turn}") for turn in range(300)]
    examples = sorted(
        run_rotate_perspectives(
            spark, sequential_turns + tied_turns, turns_per_part=16
        ).collect()
    )
    assert max(example.n_turns for example in examples) <= 32

    def get_target_turns(conv_id):
        speaker_examples = (
            row for row in examples if (row.conv_id, row.speaker) == (conv_id, "a")
        )
        return [
            int(text.removesuffix("<|im_end|>"))
            for row in speaker_examples
            for text in trained_on(row)
        ]

    assert get_target_turns(1) == sorted(get_target_turns(2)) == list(range(0, 300, 2))


@pytest.mark.parametrize(
    "first, step, repeats",
    [(-2, 1, 1), (1022, 1, 1), (-(2**63), 2**61, 1), (0, 1, 1000)],
)
def test_short_conversation_is_not_split_by_turn_numbering_or_duplicates(
    spark, first, step, repeats
):
    rows = [
        (conv_id, first + step * turn, *message)
        for conv_id, turn, *message in GROUP_CHAT
    ] * repeats
    assert collect_sorted_rows(
        run_rotate_perspectives(spark, rows)
    ) == collect_sorted_rows(run_rotate_perspectives(spark, GROUP_CHAT))


@pytest.mark.parametrize(
    "first, step", [(1_700_000_000_000, 60_000), (-(2**63), 2**56)]
)
def test_turn_number_gaps_do_not_reduce_part_size(spark, first, step):
    rows = [
        (1, first + step * turn if turn else None, "bo", f"{turn}")
        for turn in range(160)
    ]
    examples = sorted(run_rotate_perspectives(spark, rows, turns_per_part=16).collect())
    assert [(row.part, row.n_turns) for row in examples] == [
        (part, 16) for part in range(10)
    ]
    assert sum(map(trained_on, examples), []) == [
        f"{turn}<|im_end|>" for turn in range(160)
    ]


def test_later_parts_start_with_masked_system_messages_and_previous_turn(spark):
    speakers = ["system", "system", "ada", "bo", "system", "ada", "bo", "ada"]
    rows = [(1, turn, speaker, f"{turn}") for turn, speaker in enumerate(speakers)]
    result_rows = run_rotate_perspectives(spark, rows, turns_per_part=3).collect()
    examples = {(row.part, row.speaker): row for row in result_rows}
    assert examples[2, "ada"].text == (
        "<|im_start|>system\n0<|im_end|>\n"
        "<|im_start|>system\n1<|im_end|>\n"
        "<|im_start|>system\n4<|im_end|>\n"
        "<|im_start|>assistant\n5<|im_end|>\n"
        "<|im_start|>user name=bo\n6<|im_end|>\n"
        "<|im_start|>assistant\n7<|im_end|>\n"
    )
    assert examples[2, "ada"].turn_mask == [False] * 5 + [True]
    assert examples[1, "bo"].turn_mask == [False, False, False, True, False, False]
    assert sorted(sum(map(trained_on, result_rows), [])) == [
        f"{n}<|im_end|>" for n in (2, 3, 5, 6, 7)
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert collect_sorted_rows(run_rotate_perspectives(spark, [])) == []
    assert "Python" not in plan_of(run_rotate_perspectives(spark, GROUP_CHAT))
