"""Noisy-channel decoding of leetspeak, spaced-out words and elongated words.

Each character of a suspicious token maps to several lattice arcs, each weighted by the cost in
nats of the channel producing that character. Viterbi search finds the path that minimises channel
cost plus character model cost. A plain word has only one path and skips the search.
"""

import string
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tripwell.llm.character_model import WORD_BOUNDARY, CharacterModel
from tripwell.llm.documents import sanitized_text
from tripwell.llm.tasks import sizes_to_offsets, make_text_udf
from tripwell.llm.words import Words, split_words

# Maps digits and symbols to the letters they can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# These often separate two words without a space, and are rarely used to split a single word.
_CLAUSE_PUNCTUATION = ",;:?"
# Symbols that never represent a letter and can be stripped from either end of a word.
_SURROUNDING_PUNCTUATION = "".join(
    symbol for symbol in string.punctuation if symbol not in LEETSPEAK
)
# Symbols that are rare next to a word and inside a word, respectively, except as leetspeak.
_RARE_BESIDE, _RARE_INSIDE = "$+@|", "!("

# Channel costs, in nats.
_SUBSTITUTION_COST = 2.5
_INSERTED_SEPARATOR_COST = 1.0
_INSERTED_CLAUSE_PUNCTUATION_COST = 5.0
_SYMBOL_BETWEEN_WORDS_COST = 2.0
_MISSING_SPACE_COST = 2.0
_RARE_SYMBOL_COST = 5.0
_DIGIT_BESIDE_LETTER_COST = 7.0
_DOUBLED_LETTER_COST = 5.0
_ELONGATION_COST = 0.5

_LETTER_PATTERN = regex.compile(r"[\p{L}\p{M}]")
_NUMBER_PATTERN = regex.compile(r"\p{N}+")
# Matches from a token's first alphanumeric character to its last.
_TOKEN_BODY_PATTERN = regex.compile(
    r"[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?|$", regex.DOTALL
)
_SINGLE_CHARACTER_PATTERN = r"^[\"'(]*[\pL\pN!$@][\"').,;:?!]*$"
# Two tokens are merge candidates if the joined word is this many times likelier than one of them.
_SPLIT_WORD_ODDS = 8
_TOKEN_CACHE_SIZE = 1 << 18
_ROUNDING_TOLERANCE = 1e-3


class LatticeArc(NamedTuple):
    """A candidate decoding of a lattice step, valid only for paths that end in `after`."""

    written: str
    seen_by_model: str
    channel_cost: float
    after: str = ""


def build_lattice(token: str) -> Iterator[Sequence[LatticeArc]]:
    """Yield the arcs for each step of a lowercase token, including its final word boundary.

    A step is a single character or an unambiguous run of letters. A character may repeat the
    previous letter, even through substitutions and across separators, as in `s.t.u.u.p.1.i.d`.
    """
    body_start, body_end = _TOKEN_BODY_PATTERN.search(token).span()
    candidates = list(map(_get_candidate_letters, token))
    padded_letters = ["", "", *filter(None, candidates), ""]
    pos = 1
    plain_start = 0
    for index, (character, letters) in enumerate(zip(token, candidates)):
        pos += bool(letters)
        if letters == character and character not in padded_letters[pos - 1]:
            continue
        if plain_run := token[plain_start:index]:
            yield (LatticeArc(plain_run, plain_run, 0.0),)
        plain_start = index + 1
        repeat_arcs = _build_repeat_arcs(
            character,
            padded_letters[pos - 1],
            padded_letters[pos - 2] + padded_letters[pos + 1],
        )
        alternating = character in (
            token[index - 2 : index - 1],
            token[index + 2 : index + 3],
        )
        yield _build_character_arcs(
            character, body_start <= index < body_end, alternating
        ) + repeat_arcs
    yield (LatticeArc(token[plain_start:], token[plain_start:] + WORD_BOUNDARY, 0.0),)


@lru_cache(maxsize=1 << 14)
def _get_candidate_letters(character: str) -> str:
    """Return the letters that a character can represent."""
    return (
        character if _LETTER_PATTERN.match(character) else LEETSPEAK.get(character, "")
    )


@lru_cache(maxsize=1 << 14)
def _build_character_arcs(
    character: str, inside: bool, alternating: bool
) -> tuple[LatticeArc, ...]:
    """Build the candidate arcs for one character.

    A symbol `alternating` with single characters is most likely a separator in a spaced-out word.
    """
    if _get_candidate_letters(character) == character:
        return (LatticeArc(character, character, 0.0),)
    substitution_arcs = [
        LatticeArc(letter, letter, _SUBSTITUTION_COST)
        for letter in _get_candidate_letters(character)
    ]
    if character.isalnum():
        return (
            LatticeArc(character, WORD_BOUNDARY, _DIGIT_BESIDE_LETTER_COST),
            *substitution_arcs,
        )
    if character in _CLAUSE_PUNCTUATION:
        return LatticeArc(WORD_BOUNDARY, WORD_BOUNDARY, 0.0), LatticeArc(
            "", "", _INSERTED_CLAUSE_PUNCTUATION_COST
        )
    rarity_cost = _RARE_SYMBOL_COST * (
        character in _RARE_BESIDE or inside and character in _RARE_INSIDE
    )
    if not inside:
        return LatticeArc(WORD_BOUNDARY, WORD_BOUNDARY, rarity_cost), *substitution_arcs
    boundary_arc = LatticeArc(
        WORD_BOUNDARY,
        WORD_BOUNDARY,
        _SYMBOL_BETWEEN_WORDS_COST + rarity_cost + _MISSING_SPACE_COST * alternating,
    )
    return (
        boundary_arc,
        LatticeArc("", "", _INSERTED_SEPARATOR_COST + rarity_cost),
        *substitution_arcs,
    )


@lru_cache(maxsize=1 << 14)
def _build_repeat_arcs(
    character: str, before: str, further: str
) -> tuple[LatticeArc, ...]:
    """Build arcs that drop a repeat of a letter in `before`, at lower cost if also in `further`."""
    substitution_cost = (
        0.0 if _get_candidate_letters(character) == character else _SUBSTITUTION_COST
    )
    costs = {
        True: substitution_cost + _ELONGATION_COST,
        False: substitution_cost + _DOUBLED_LETTER_COST,
    }
    repeated_letters = (
        letter for letter in _get_candidate_letters(character) if letter in before
    )
    return tuple(
        LatticeArc("", "", costs[letter in further], letter)
        for letter in repeated_letters
    )


def viterbi_decode(
    lattice: Iterator[Sequence[LatticeArc]], model: CharacterModel
) -> str:
    """Return the lowest-cost decoding of a lattice, keeping the best path for each context.

    Costs never decrease, so a path is pruned once it costs more than the complete greedy path.
    """
    lattice = list(lattice)
    paths = {model.start: (0.0, None)}
    upper_bound = _greedy_path_cost(lattice, model) + _ROUNDING_TOLERANCE
    for arcs in lattice:
        next_paths = {}
        for context, (path_cost, backpointer) in paths.items():
            for output, model_input, channel_cost, required_suffix in arcs:
                if path_cost + channel_cost <= upper_bound and context.endswith(
                    required_suffix
                ):
                    next_context, model_cost = model.extend(context, model_input)
                    cost = path_cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (cost, (backpointer, output))
        paths = next_paths
    outputs, (_, backpointer) = [], paths[model.start]
    while backpointer:
        backpointer, output = backpointer
        outputs.append(output)
    return WORD_BOUNDARY.join("".join(reversed(outputs)).split())


def _greedy_path_cost(
    lattice: Sequence[Sequence[LatticeArc]], model: CharacterModel
) -> float:
    """Return the cost of the path that takes the lowest-cost arc at each step."""
    path_cost, context = 0.0, model.start
    for arcs in lattice:
        best = (np.inf, context)
        for _, model_input, channel_cost, required_suffix in arcs:
            if path_cost + channel_cost < best[0] and context.endswith(required_suffix):
                next_context, model_cost = model.extend(context, model_input)
                best = min(best, (path_cost + channel_cost + model_cost, next_context))
        path_cost, context = best
    return path_cost


class Deobfuscator:
    """Deobfuscates batches of texts into lowercase words, decoding each distinct token once."""

    def __init__(self, model: CharacterModel):
        self.model = model

    def texts(self, texts: pa.Array) -> pa.Array:
        return self.words(texts).joined()

    def words(self, texts: pa.Array) -> Words:
        tokens = split_words(pc.utf8_lower(texts))
        tokens = _merge_tokens_at_gaps(
            tokens, _find_single_character_gaps(tokens) | self._inside_words(tokens)
        )
        stripped = _strip_surrounding_punctuation(tokens.vocabulary)
        needs_search = _needs_search(stripped, self.model)
        decoded = map(
            self._remembered,
            stripped.filter(needs_search).to_numpy(zero_copy_only=False),
        )
        restored = split_words(
            pc.replace_with_mask(
                stripped, needs_search, pa.array(decoded, stripped.type)
            )
        )
        return Words(
            restored.vocabulary, *tokens.expand(restored.codes, restored.bounds)
        )

    def restore(self, token: str) -> str:
        """Decode one lowercase token into the words it represents."""
        if not _LETTER_PATTERN.search(token):
            return " ".join(_NUMBER_PATTERN.findall(token))
        return viterbi_decode(build_lattice(token), self.model)

    def _inside_words(self, tokens: Words) -> np.ndarray:
        """Flag adjacent token pairs that are much more likely as one word, such as `id iot`."""
        heads = pc.utf8_ltrim(tokens.vocabulary, _SURROUNDING_PUNCTUATION + "*(")
        tails = pc.utf8_rtrim(tokens.vocabulary, _SURROUNDING_PUNCTUATION + "*!")
        fragments = pa.concat_arrays([heads, tails]).dictionary_encode()
        head_codes, tail_codes = np.split(fragments.indices.to_numpy(), 2)
        left = head_codes[tokens.codes[:-1]]
        right = tail_codes[tokens.codes[1:]]
        matches = pc.match_substring_regex(fragments.dictionary, r"^[\pL\pM]+$")
        is_alpha = matches.to_numpy(zero_copy_only=False)
        is_candidate = is_alpha[left] & is_alpha[right] & (np.diff(tokens.owners) == 0)
        code_points = _to_code_points(fragments.dictionary.filter(matches))
        word_indices = sizes_to_offsets(is_alpha)
        merge_mask = np.zeros(len(is_candidate), bool)
        merge_mask[is_candidate] = self.model.likelier_joined(
            code_points,
            word_indices[left[is_candidate]],
            word_indices[right[is_candidate]],
            _SPLIT_WORD_ODDS,
        )
        return merge_mask

    @cached_property
    def _remembered(self):
        return lru_cache(_TOKEN_CACHE_SIZE)(self.restore)

    def __reduce__(self):
        return Deobfuscator, (self.model,)


def deobfuscate_text(spark: SparkSession, model: CharacterModel) -> Column:
    """Return the `text` column as deobfuscated lowercase words and numbers, without punctuation."""
    return make_text_udf(spark, Deobfuscator(model).texts, "string")(sanitized_text())


def _strip_surrounding_punctuation(tokens: pa.Array) -> pa.Array:
    """Strip leading and trailing punctuation from tokens.

    Paired asterisks mark emphasis and are stripped. Unpaired ones may mask a vowel and are kept.
    """
    punctuation = _SURROUNDING_PUNCTUATION + "*"
    asterisks_after_ltrim = pc.count_substring(pc.utf8_ltrim(tokens, punctuation), "*")
    asterisks_after_rtrim = pc.count_substring(pc.utf8_rtrim(tokens, punctuation), "*")
    is_paired = pc.equal(asterisks_after_ltrim, asterisks_after_rtrim)
    return pc.if_else(
        is_paired,
        pc.utf8_trim(tokens, punctuation),
        pc.utf8_trim(tokens, _SURROUNDING_PUNCTUATION),
    )


def _needs_search(tokens: pa.Array, model: CharacterModel) -> np.ndarray:
    """Flag tokens whose lowest-cost decoding may differ from the token itself.

    An alphabetic word with one doubled letter has only two paths, which are scored in bulk.
    """
    is_alpha = pc.utf8_is_alpha(tokens).to_numpy(zero_copy_only=False)
    token_indices = np.repeat(
        np.arange(len(tokens)), pc.utf8_length(tokens).to_numpy() + 1
    )
    code_points = _to_code_points(tokens)
    is_repeat = code_points == np.roll(code_points, 1)
    repeat_counts = np.bincount(token_indices[is_repeat], minlength=len(tokens))
    needs_search = ~is_alpha | (repeat_counts > 1)
    has_two_paths = is_alpha & (repeat_counts == 1)
    original_costs = model.word_costs(code_points[has_two_paths[token_indices]])
    collapsed_costs = model.word_costs(
        code_points[has_two_paths[token_indices] & ~is_repeat]
    )
    needs_search[has_two_paths] = (
        collapsed_costs + _DOUBLED_LETTER_COST < original_costs + _ROUNDING_TOLERANCE
    )
    return needs_search


def _to_code_points(words: pa.Array) -> np.ndarray:
    """Return the code points of all words, with a word boundary after each word."""
    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), WORD_BOUNDARY
    )[0].as_py()
    return np.frombuffer(
        (text + WORD_BOUNDARY if len(words) else "").encode("utf-32-le"), np.uint32
    )


def _find_single_character_gaps(tokens: Words) -> np.ndarray:
    """Flag adjacent token pairs within a run of three or more single-character tokens."""
    matches = pc.match_substring_regex(tokens.vocabulary, _SINGLE_CHARACTER_PATTERN)
    is_single = matches.to_numpy(zero_copy_only=False)[tokens.codes]
    both_single = np.pad(
        is_single[:-1] & is_single[1:] & (np.diff(tokens.owners) == 0), 1
    )
    return both_single[1:-1] & (both_single[:-2] | both_single[2:])


def _merge_tokens_at_gaps(tokens: Words, merge_mask: np.ndarray) -> Words:
    """Merge tokens across flagged gaps, keeping the spaces so the decoder can choose to drop them."""
    runs = np.flatnonzero(np.diff(merge_mask, prepend=False, append=False)).reshape(
        -1, 2
    ) + (0, 1)
    codes = tokens.codes.copy()
    keep_mask = np.ones(len(tokens.codes), bool)
    merged_tokens = []
    for start, stop in runs:
        codes[start], keep_mask[start + 1 : stop] = (
            len(tokens.vocabulary) + len(merged_tokens),
            False,
        )
        merged_tokens.append(
            " ".join(tokens.vocabulary.take(tokens.codes[start:stop]).to_pylist())
        )
    vocabulary = pa.concat_arrays(
        [tokens.vocabulary, pa.array(merged_tokens, tokens.vocabulary.type)]
    )
    return Words(vocabulary, codes, tokens.bounds).where(keep_mask)
