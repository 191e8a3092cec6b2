import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.support import collect_sorted_rows
from tripwell.llm.character_model import CharacterModel, fit_character_model
from tripwell.llm.deobfuscation import (
    LEETSPEAK,
    Deobfuscator,
    build_lattice,
    viterbi_decode,
)
from tripwell.llm.toxicity import fit_toxicity_model, score_toxicity
from tripwell.session import create_small_dataframe

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ("idiot", "stupid", "loser", "fool")
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP1D": "stupid",
    "l0$3r!!!": "loser",
    "f00l": "fool",
    "i d i o t,": "idiot",
    "s.t.u.p.i.d": "stupid",
    "lo\u200bser": "loser",
    "stuuuuupiiiid": "stupid",
    "fooooool": "fool",
    "iddiot": "idiot",
    "id*ot": "idiot",
    "l 0 s 3 r": "loser",
    "lo0o0o$5ser": "loser",
    "s.t.u.u.u.p.1.i.!.d": "stupid",
    "(id iot!)": "idiot",
    "**#l0ser**": "loser",
    "*diot": "idiot",
    '"*diot",': "idiot",
    "***diot**": "idiot",
    "tarenk*": "tarenka",
    "*taren*,": "taren",
    "*stupid loser*": "stupid loser",
    "s t u p i d  l o s e r": "stupid loser",
}


def generate_labelled_rows(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        is_toxic = rng.random() < 0.2
        words = generate_words(rng, rng.randint(5, 150)) + rng.sample(
            INSULTS, 2 * is_toxic
        )
        yield doc_id, " ".join(rng.sample(words, len(words))), int(is_toxic)


def create_labels_df(spark, rows):
    return create_small_dataframe(
        spark, [(doc_id, label) for doc_id, _, label in rows], "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def spelling(spark):
    return fit_character_model(
        create_documents_df(spark, [*generate_labelled_rows(0, 400), (None, None)])
    )


@pytest.fixture(scope="module")
def model(spark, spelling):
    rows = [
        *generate_labelled_rows(0, 400),
        (400, None, 0),
        (401, "no label", None),
        (None, "no id", 1),
    ]
    docs_df = create_documents_df(spark, rows + rows[:3])
    return fit_toxicity_model(
        docs_df, create_labels_df(spark, rows + rows[:3]), spelling, max_examples=300
    )


def score_texts(spark, model, texts):
    scored_df = score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    return [row.score for row in sorted(scored_df.collect())]


@pytest.mark.parametrize("disguised, plain", OBFUSCATED_WORDS.items())
def test_restores_obfuscated_words(spelling, disguised, plain):
    restored = Deobfuscator(spelling).texts(pa.array([f"Taren {disguised} dormi."]))
    assert restored.to_pylist() == [f"taren {plain} dormi"]


def test_preserves_plain_words_and_numbers(spelling):
    plain_text = " ".join(generate_words(random.Random(1), 500))
    texts = [plain_text, "Taren! (Dormi), 2024: kaso,wenol...", "i d", "i", "", "?!"]
    restored = Deobfuscator(spelling).texts(pa.array(texts)).to_pylist()
    assert restored == [plain_text, "taren dormi 2024 kaso wenol", "i d", "i", "", ""]


@given(st.text("idot1!* .", min_size=1, max_size=4))
def test_viterbi_finds_minimum_cost_path(spelling, token):
    costs = {}
    for path in product(*build_lattice(token)):
        output_chars, scored_chars, channel_costs, required_suffixes = zip(*path)
        if all(
            "".join(scored_chars[:step]).endswith(suffix)
            for step, suffix in enumerate(required_suffixes)
        ):
            cost = (
                sum(channel_costs)
                + spelling.extend(spelling.start, "".join(scored_chars))[1]
            )
            costs.setdefault(" ".join("".join(output_chars).split()), []).append(cost)
    min_cost = min(map(min, costs.values()))
    assert min(costs[viterbi_decode(build_lattice(token), spelling)]) == pytest.approx(
        min_cost
    )


@settings(deadline=None)
@given(st.lists(st.text("idotfl😀", min_size=2, max_size=7), max_size=5))
def test_batch_decoding_and_costs_match_per_word_results(spelling, words):
    decoder, words = Deobfuscator(spelling), [*words, "fool", "iddiot"]
    assert decoder.texts(pa.array(words)).to_pylist() == list(
        map(decoder.restore, words)
    )
    code_points = np.array(list(map(ord, " ".join([*words, ""]))), np.uint32)
    expected_costs = [spelling.extend(spelling.start, f"{word} ")[1] for word in words]
    assert spelling.word_costs(code_points) == pytest.approx(expected_costs)


def test_character_probabilities_sum_to_one():
    model = CharacterModel(2, {" a": 3, "ab": 2, "a ": 1, "b ": 2})
    alphabet = list(map(chr, range(1000)))
    for context in ("a", " ", "z"):
        assert sum(
            model.probability(context + char) for char in alphabet
        ) == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [40, 100_000])
def test_pruned_model_has_exact_counts_and_stays_normalized(spark, max_grams):
    words = generate_words(random.Random(4), 300)
    model = fit_character_model(
        create_documents_df(spark, enumerate(words)), max_grams=max_grams
    )
    ngram_counts = Counter(
        f" {word} "[start:end]
        for word in words
        for end in range(2, len(word) + 3)
        for start in range(max(end - 6, 0), end)
    )
    top_ngrams = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:max_grams]
    expected = CharacterModel(6, {ngram: ngram_counts[ngram] for ngram in top_ngrams})
    assert list(map(model.probability, ngram_counts)) == list(
        map(expected.probability, ngram_counts)
    )
    for context in (" ", "e", "ste", " dor"):
        assert sum(
            model.probability(context + chr(n)) for n in range(1000)
        ) == pytest.approx(1)


def test_preserves_valid_double_letter_when_single_is_more_frequent(spark):
    text = "tables cables fables " * 1000 + "worthless " * 3
    decoder = Deobfuscator(fit_character_model(create_documents_df(spark, [(1, text)])))
    restored = decoder.texts(
        pa.array(["worthless", "w0rthl3$$", "worthlessssss", "tablessss"])
    )
    assert restored.to_pylist() == ["worthless", "worthless", "worthless", "tables"]


def test_restores_unseen_text_with_mixed_obfuscation(spelling):
    rng = random.Random(5)

    def obfuscate_letter(letter):
        symbols = [
            symbol
            for symbol, letters in LEETSPEAK.items()
            if letter in letters and symbol != "*"
        ]
        repeats = 4 if rng.random() < 0.1 else 1
        return "".join(rng.choices([*symbols, *letter * 3], k=repeats))

    words = [word for word in generate_words(rng, 1500) if len(word) > 3]
    obfuscated = pa.array("".join(map(obfuscate_letter, word)) for word in words)
    restored = Deobfuscator(spelling).texts(obfuscated).to_pylist()
    assert sum(map(str.__eq__, restored, words)) > 0.97 * len(words)


def test_rejoins_split_insults_that_are_rare_in_corpus(spark):
    # The insults are synthetic and less frequent than over 20,000 other words.
    common_words = ["".join(syllables) for syllables in product(SYLLABLES, repeat=4)]
    text = " ".join(common_words * 3 + ["achkeiter", "fripouxy"] * 2)
    decoder = Deobfuscator(fit_character_model(create_documents_df(spark, [(1, text)])))
    plain_text = " ".join(common_words[::50])
    restored = decoder.texts(
        pa.array([f"{plain_text} ac hkeiter {plain_text}", "(fripo uxy!)"])
    )
    assert restored.to_pylist() == [f"{plain_text} achkeiter {plain_text}", "fripouxy"]


@pytest.mark.parametrize("odds", [0.01, 8])
def test_boundary_scoring_joins_same_fragments_as_full_scoring(spelling, odds):
    words = [*INSULTS, *generate_words(random.Random(8), 8)]
    fragments = [
        part
        for word in words
        for i in range(1, len(word))
        for part in (word[:i], word[i:])
    ]

    def word_cost(word):
        return spelling.extend(spelling.start, f"{word} ")[1]

    code_points = np.array(list(map(ord, " ".join([*fragments, ""]))), np.uint32)
    left, right = np.array(list(product(range(len(fragments)), repeat=2))).T
    expected = [
        word_cost(a + b) + np.log(odds)
        < (min if len(a + b) == 2 else max)(word_cost(a), word_cost(b))
        for a, b in product(fragments, repeat=2)
    ]
    assert spelling.likelier_joined(code_points, left, right, odds).tolist() == expected


def test_words_are_never_joined_across_texts(spelling):
    texts = ["id", "iot", "f", "o", "o", "l"]
    assert Deobfuscator(spelling).texts(pa.array(texts)).to_pylist() == texts


def test_classifies_held_out_documents(spark, model):
    _, texts, labels = zip(*generate_labelled_rows(2, 200))
    assert (
        tuple(int(score >= 0.3) for score in score_texts(spark, model, texts)) == labels
    )


def generate_rare_words(rng, count):
    return ["".join(rng.sample("cghjpqvxyz", 9)) for _ in range(count)]


def test_lexicon_keeps_every_term_with_evidence(spark):
    rng = random.Random(6)
    insults = generate_rare_words(rng, 2500)
    rows = [
        (doc_id, " ".join(rng.sample(insults, len(insults))), 1) for doc_id in range(4)
    ]
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, rows), fit_character_model(docs_df)
    )
    assert {f"{word} " for word in insults} <= set(model.lexicon.terms)


@pytest.mark.parametrize("edits", [0, 3])
def test_duplicates_of_long_toxic_document_count_once(spark, spelling, edits):
    rng = random.Random(7)
    benign_words = generate_rare_words(rng, 400)
    doc_words = [*benign_words, *generate_words(rng, 400), "idiot"]
    duplicates = [
        (doc_id, " ".join(apply_random_edits(rng, doc_words, edits)), 1)
        for doc_id in range(400, 500)
    ]
    rows = [*generate_labelled_rows(0, 400), *duplicates]
    model = fit_toxicity_model(
        create_documents_df(spark, rows), create_labels_df(spark, rows), spelling
    )
    assert {f"{word} " for word in INSULTS} <= set(model.lexicon.terms)
    assert not {f"{word} " for word in benign_words} & set(model.lexicon.terms)
    _, texts, labels = zip(*generate_labelled_rows(2, 200))
    assert (
        tuple(int(score >= 0.3) for score in score_texts(spark, model, texts)) == labels
    )


def test_learns_insult_added_to_copies_of_clean_documents(spark, spelling):
    clean_rows = [
        (doc_id, " ".join(generate_words(random.Random(doc_id), 300)), 0)
        for doc_id in range(3)
    ]
    rows = clean_rows + [
        (doc_id + 3, f"{text} idiot", 1) for doc_id, text, _ in clean_rows
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, rows), create_labels_df(spark, rows), spelling
    )
    assert "idiot " in model.lexicon.terms


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    plain_score, obfuscated_score = score_texts(
        spark, model, ["Taren stupid loser.", "Taren 5tuuuup1d l o s e r."]
    )
    assert plain_score == obfuscated_score > 0.8


def test_scores_edge_case_texts(spark, model):
    long_text = " ".join(generate_words(random.Random(3), 200_000))
    texts = [
        None,
        "",
        "a " * 20_000,
        "x1" * 20_000,
        long_text,
        f"{long_text} {' '.join(INSULTS)}",
    ]
    *clean_scores, toxic_suffix_score = score_texts(spark, model, texts)
    assert all(0 < score < 0.1 for score in clean_scores) and toxic_suffix_score > 0.3
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, [(None, "")]), model)
    ) == [(None, clean_scores[0], 0)]


def test_handles_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity_model(
        empty_df, create_labels_df(spark, []), fit_character_model(empty_df)
    )
    assert score_toxicity(empty_df, model).count() == 0
    assert score_texts(spark, model, ["1d10t", None]) == pytest.approx(
        [0.047] * 2, abs=0.001
    )
