"""Test spelling variant detection against an all-pairs comparison. All words are synthetic."""

import itertools
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_prepared_rows
from tests.support import frame, rows_of, run_concurrently
from zonecast import SettingsError
from zonecast.llm.reduced_words import ReducedWords
from zonecast.llm.spelling_variants import (
    SpellingConfig,
    group_variants,
    find_spelling_variants,
)

SPELLING_CONFIGS = {
    "usual": SpellingConfig(),
    "two symbols": SpellingConfig(symbols=2, crowd=10_000),
    "some crowds": SpellingConfig(symbols=3, crowd=3),
    "one crowd per length": SpellingConfig(symbols=1, crowd=1),
}


def letter_runs(text):
    tokens = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [token.encode().lower().decode() for token in tokens]


def build_vocabulary(tokens):
    return {word: n for word, n in Counter(tokens).items() if len(word) >= 6 and n >= 5}


def is_within_one_edit(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def brute_force_variants(counts):
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


def make_dense_vocabulary():
    """Return counts for many similar words, where three letters reduce to the same symbol."""
    rng = random.Random(3)
    words = ("".join(rng.choices("aiéb", k=rng.randint(1, 7))) for _ in range(1500))
    return {word: 5 ** rng.randint(0, 6) for word in [*words, "", "😀", "😀a", "中a"]}


@pytest.fixture(scope="module")
def grouped(spark):
    invalid_rows = [(None, 9), ("uncounted", None), ("unseen", 0)]
    counts_df = frame(
        spark,
        "word string, n bigint",
        [*make_dense_vocabulary().items(), *invalid_rows],
    )
    cases = {
        name: lambda config=config: rows_of(group_variants(counts_df, config))
        for name, config in SPELLING_CONFIGS.items()
    }
    return run_concurrently(
        {**cases, "brute force": lambda: brute_force_variants(make_dense_vocabulary())}
    )


@pytest.mark.parametrize("name", SPELLING_CONFIGS)
def test_variants_match_brute_force_for_any_alphabet_size_and_bucket_limit(
    grouped, name
):
    assert grouped(name) == grouped("brute force")


def test_neighbours_include_all_single_edits():
    words = [
        "".join(w)
        for length in range(6)
        for w in itertools.product("abc", repeat=length)
    ]
    reduced = ReducedWords(pa.array(words), 3)
    word_by_key = dict(zip(reduced.keys.tolist(), words))
    key_pairs = (
        pair
        for keys, neighbour_keys in reduced.neighbours()
        for pair in zip(keys, neighbour_keys)
    )
    word_pairs = {
        (word_by_key[key], word_by_key.get(neighbour_key))
        for key, neighbour_key in key_pairs
        if key != neighbour_key
    }

    assert len(word_by_key) == len(words)
    assert {pair for pair in word_pairs if len(pair[0]) < 5} == {
        pair
        for pair in itertools.product(words, words)
        if len(pair[0]) < 5 and is_within_one_edit(*pair)
    }


def test_handles_ties_frequency_ratios_casing_and_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (
            20,
            "Garden, GARDEN-garden9garden_garden " * 5 + "harden " * 25 + "warden " * 5,
        ),
        (21, "winter " * 24 + "winner " * 5 + "winder " * 4 + "inter " * 99),
        (None, "Émigré émigré " * 5),
        *[(22, "gardens")] * 5,
    ]

    assert rows_of(find_spelling_variants(documents(spark, rows))) == [
        ("garden", None, "garden", 25, 3, None),
        ("gardens", "garden", "garden", 5, 1, 25),
        ("harden", None, "harden", 25, 2, None),
        ("warden", "garden", "garden", 5, 2, 25),
        ("winner", None, "winner", 5, 1, None),
        ("winter", None, "winter", 24, 1, None),
        ("Émigré", None, "Émigré", 5, 1, None),
        ("émigré", None, "émigré", 5, 1, None),
    ]


def test_long_variant_chain_resolves_to_root(spark):
    chain = [("chain" + "s" * step, 5**step) for step in range(18)]
    result_df = group_variants(frame(spark, "word string, n bigint", chain))

    assert rows_of(result_df, "word", "root") == [
        (word, chain[-1][0]) for word, _ in chain
    ]


def test_handles_very_long_words_in_very_long_text(spark):
    word = "".join(random.Random(1).choices("abcdé", k=20_000))
    typo = word[:9_000] + word[9_001:]
    result_df = find_spelling_variants(
        documents(spark, [(1, f"{word} " * 25 + f"{typo} " * 5)])
    )

    assert rows_of(result_df) == brute_force_variants({word: 25, typo: 5})


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too few of these")]])
def test_empty_vocabulary_returns_no_rows(spark, rows):
    assert find_spelling_variants(documents(spark, rows)).collect() == []


@pytest.mark.parametrize("setting", [{"ratio": 1}, {"symbols": 0}, {"min_length": 0}])
def test_rejects_invalid_settings(setting):
    with pytest.raises(SettingsError):
        SpellingConfig(**setting)


def test_job_covers_all_prepared_documents(job_rows, prepared):
    tokens = [
        token for _, text in read_prepared_rows(prepared) for token in letter_runs(text)
    ]

    assert sorted(map(tuple, job_rows("word_forms"))) == brute_force_variants(
        build_vocabulary(tokens)
    )
