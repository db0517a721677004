"""Language identification on synthetic languages."""

import random

import numpy as np
import pytest

from riskloom.llm.language import (
    NGRAM_ORDERS,
    LanguageFilters,
    identify_language,
    learn_language_filters,
)
from tests.llm.texts import collect_ordered, create_documents_df

# Use more than eight languages so that the bitmasks span two bytes.
LANGUAGES = [f"l{index:02}" for index in range(11)]
SCHEMA = "text string, lang string"


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    """Generate words from twenty language-specific syllables; all languages share one alphabet."""
    syllable_rng = random.Random(lang)
    word_rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopéñжш", k=3)) for _ in range(20)
    ]
    return " ".join(
        "".join(word_rng.choices(syllables, k=word_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    """Train filters on texts that quote other languages, plus rows with no text or no label."""
    mixed_language_rows = [
        (
            f"{generate_language_text(lang, seed, 200)} {generate_language_text(LANGUAGES[seed % 11], seed, 30)}",
            lang,
        )
        for lang in LANGUAGES
        for seed in range(22)
    ]
    return learn_language_filters(
        spark.createDataFrame(
            [*mixed_language_rows, (None, "mute"), ("", "l00"), ("abc", None)], SCHEMA
        )
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    expected = LANGUAGES * 10
    texts = [
        generate_language_text(lang, 1000 + seed, 8).upper() + "!"
        for seed, lang in enumerate(expected)
    ]
    predictions = collect_ordered(
        identify_language(create_documents_df(spark, texts), filters),
        "lang_pred",
        "score",
    )
    assert filters.languages == tuple(LANGUAGES)
    assert [lang for lang, _ in predictions] == expected
    assert all(0.6 < score <= 1 for _, score in predictions)


def test_prediction_does_not_truncate_long_text(filters):
    text = f"{generate_language_text('l01', 0, 100_000)} {generate_language_text('l09', 0, 150_000)}"
    assert filters.predict([text.encode()])[0] == ["l09"]


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = collect_ordered(
        identify_language(
            create_documents_df(spark, [None, "", "12 ?! ́", "東"]), filters
        ),
        "lang_pred",
        "score",
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3][0] in LANGUAGES


def test_false_positive_rates_match_rates_measured_on_random_ngrams(filters):
    ngram_hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    measured_rates = np.unpackbits(
        filters.masks(ngram_hashes), axis=0, bitorder="little"
    ).mean(axis=1)[: len(LANGUAGES)]
    np.testing.assert_allclose(measured_rates, filters.false_positive_rates, atol=0.002)


def test_false_positives_from_saturated_filter_do_not_change_prediction(filters):
    cells = filters.cells.copy()
    cells[0] |= np.random.default_rng(0).random(cells.shape[1]) < 0.85
    text = f"{generate_language_text('l05', 1, 400)} {generate_language_text('unlearned', 1, 400)}"
    assert LanguageFilters(filters.languages, cells).predict([text.encode()])[0] == [
        "l05"
    ]


def test_breaks_ties_alphabetically(spark):
    tied_filters = learn_language_filters(
        spark.createDataFrame([("same words", "zz"), ("same words", "aa")] * 2, SCHEMA)
    )
    assert tied_filters.predict([b"same"])[0] == ["aa"]


def test_language_is_undetermined_without_training_data(spark):
    empty_filters = learn_language_filters(spark.createDataFrame([], SCHEMA))
    assert collect_ordered(
        identify_language(create_documents_df(spark, ["abc"]), empty_filters),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_scores_approximate_exact_ngram_hit_rates(spark):
    def extract_ngrams(text: str) -> list[str]:
        return [
            f" {text} "[start : start + size]
            for size in NGRAM_ORDERS
            for start in range(len(text) + 3 - size)
        ]

    examples = [(generate_language_text(lang, 0, 150), lang) for lang in LANGUAGES]
    ngrams_by_lang = {lang: set(extract_ngrams(text)) for text, lang in examples}
    filters = learn_language_filters(
        spark.createDataFrame(examples, SCHEMA), min_share=0, min_dominance=0
    )
    for main_lang, quoted_lang in zip(LANGUAGES, LANGUAGES[1:]):
        text = f"{generate_language_text(main_lang, 1, 300)} {generate_language_text(quoted_lang, 2, 100)}"
        hit_rates = {
            lang: np.mean([ngram in ngrams for ngram in extract_ngrams(text)])
            for lang, ngrams in ngrams_by_lang.items()
        }
        (lang,), (score,) = filters.predict([text.encode()])
        assert lang == max(hit_rates, key=hit_rates.get) and score == pytest.approx(
            hit_rates[lang], abs=0.02
        )


def test_rejects_filters_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="raise max_bytes"):
        learn_language_filters(
            spark.createDataFrame(
                [(generate_language_text("l00", 0, 200), "l00")], SCHEMA
            ),
            max_bytes=2000,
        )
