"""Dense toxicity features: lexicon densities, second-person targeting, capitalization and obfuscated spelling."""

import string
from collections.abc import Sequence
from functools import cache

import numpy as np

from riskloom.llm.arrays import (
    KeyIndex,
    Ragged,
    distinct,
    hash_spans,
    lengths_to_offsets,
    ranges,
    sum_segments,
)
from riskloom.llm.words import (
    SPACE,
    Words,
    to_code_points,
    build_case_folding_table,
    major_unicode_categories,
    from_code_points,
)

# Common English insults and profanity. Other words, and other languages, are learned from labels.
SEED_WORDS = """
    arse arsehole ass asshole assholes bastard bastards bitch bitches bullshit clown clowns coward crap creep cretin
    cunt damn degenerate dick dickhead disgusting douche douchebag dumb dumbass filth filthy fool fools freak fuck
    fucked fucker fucking garbage hate idiot idiotic idiots imbecile jackass jerk loser losers moron moronic morons
    motherfucker pathetic pig piss prick scum scumbag shit shitty slut stupid trash twat ugly useless vermin wanker
    whore worthless
"""
# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves u ur du dich dir dein deine euch euer tu te toi ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
"""
PROXIMITY_WORDS = 5
# A learned term is a whole word or a prefix in this byte length range. Prefixes match a stem's inflected forms.
SHORTEST_STEM, LONGEST_STEM = 4, 10
WEIGHT_TIERS = {"weak": 0.0, "medium": 0.4, "strong": 0.7}

FEATURES = (
    "n_words",
    *(
        f"{kind}_{metric}"
        for kind in ("seed", "unmasked", *WEIGHT_TIERS, "any")
        for metric in ("count", "density")
    ),
    "top_weight",
    "second_person_density",
    "addressed_share",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "inner_symbol_rate",
    "stretched_rate",
    "spelled_out_rate",
)

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")


class Lexicon:
    """Maps learned terms, hashed by `extract_word_terms`, to weights between 0 and 1."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        self._terms = KeyIndex(terms)
        self._weights = np.append(weights, 0.0)

    def word_weights(self, words: Words) -> np.ndarray:
        """Return the maximum term weight for each word, or 0 if none of its terms are in the lexicon."""
        word_ids, terms = extract_word_terms(words)
        return np.maximum.reduceat(
            self._weights[self._terms.find(terms.values)], terms.offsets[:-1]
        )[word_ids]


def extract_word_terms(words: Words) -> tuple[np.ndarray, Ragged]:
    """Dictionary-encode the words, and return each word's id and the term hashes for each id."""
    word_ids, unique_indices = KeyIndex().intern(words.hashes)
    starts = words.starts[unique_indices]
    lengths = words.ends[unique_indices] - words.starts[unique_indices]
    n_terms = 1 + np.maximum(np.minimum(lengths, LONGEST_STEM) - SHORTEST_STEM + 1, 0)
    term_lengths = ranges(SHORTEST_STEM, n_terms)
    offsets = lengths_to_offsets(n_terms)
    # The whole-word term includes the trailing space to distinguish it from a prefix with the same letters.
    term_lengths[offsets[1:] - 1] = lengths + 1
    return word_ids, Ragged(
        hash_spans(words.data, np.repeat(starts, n_terms), term_lengths), offsets
    )


def extract_text_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct term hashes, plus the text index and term index of each distinct (text, term) pair."""
    word_ids, terms = extract_word_terms(words)
    vocabulary = KeyIndex()
    pairs = distinct(words.owners << 32 | word_ids)
    term_indices = Ragged(vocabulary.intern(terms.values)[0], terms.offsets).take(
        pairs & 0xFFFFFFFF
    )
    pairs = distinct(
        np.repeat(pairs >> 32, np.diff(term_indices.offsets)) << 32
        | term_indices.values
    )
    return vocabulary.keys, pairs >> 32, pairs & 0xFFFFFFFF


def extract_toxicity_features(texts: Sequence[bytes], lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for an empty text."""
    characters = to_code_points(texts)
    folded = build_case_folding_table("LMN")[characters.values]
    words = Words(from_code_points(Ragged(folded, characters.offsets)))
    n_words = np.maximum(words.counts, 1)

    def count(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, words.offsets)

    is_seed = _build_word_index(SEED_WORDS).find(words.hashes) >= 0
    weights = lexicon.word_weights(words)
    is_abusive = is_seed | (weights > WEIGHT_TIERS["medium"])
    counts = {
        "seed": count(is_seed),
        "unmasked": _count_deobfuscated_seeds(texts),
        "any": count(is_abusive),
    }
    counts |= {
        tier: count(weights > threshold) for tier, threshold in WEIGHT_TIERS.items()
    }
    max_weight = np.zeros(len(texts))
    np.maximum.at(max_weight, words.owners, weights)
    is_second_person = _build_word_index(SECOND_PERSON_WORDS).find(words.hashes) >= 0
    is_single_byte = words.ends - words.starts == 1
    features = {
        "n_words": words.counts,
        **{f"{kind}_count": n for kind, n in counts.items()},
        **{f"{kind}_density": n / n_words for kind, n in counts.items()},
        "top_weight": max_weight,
        "second_person_density": count(is_second_person) / n_words,
        "addressed_share": count(_flag_nearby(is_abusive, is_second_person, words))
        / np.maximum(counts["any"], 1),
        "spelled_out_rate": count(
            _flag_between(is_single_byte, is_single_byte, words.offsets)
        )
        / n_words,
        **_character_rates(characters, folded),
    }
    return np.stack([features[name] for name in FEATURES], axis=1, dtype=np.float64)


def _character_rates(characters: Ragged, folded: np.ndarray) -> dict[str, np.ndarray]:
    code_points, offsets = characters
    categories = major_unicode_categories().view(np.uint8)[code_points]
    is_letter = categories == ord("L")
    is_obfuscation_char = np.isin(
        code_points, [*map(ord, string.digits + "!#$%&*@_")], kind="table"
    )
    is_inside_run = (
        is_letter & (folded == np.roll(folded, 1)) & (folded == np.roll(folded, -1))
    )
    masks = {
        "capital_rate": is_letter & (folded != code_points),
        "punctuation_rate": categories == ord("P"),
        "exclamation_rate": (code_points == ord("!")) | (code_points == ord("?")),
        "inner_symbol_rate": _flag_between(is_obfuscation_char, is_letter, offsets),
        "stretched_rate": _flag_between(is_inside_run, is_letter, offsets),
    }
    return {
        name: sum_segments(mask, offsets) / np.maximum(np.diff(offsets), 1)
        for name, mask in masks.items()
    }


def _count_deobfuscated_seeds(texts: Sequence[bytes]) -> np.ndarray:
    words = _deobfuscate_words(texts)
    return sum_segments(
        _deobfuscated_seed_index().find(words.hashes) >= 0, words.offsets
    )


def _deobfuscate_words(texts: Sequence[bytes]) -> Words:
    """Split texts into words after decoding leetspeak and collapsing repeated letters."""
    code_points, offsets = to_code_points(
        [b" " + text.translate(_LEETSPEAK_TABLE) for text in texts]
    )
    folded = build_case_folding_table("LMN")[code_points]
    keep_mask = (folded != np.roll(folded, 1)) | (folded == SPACE)
    return Words(
        from_code_points(
            Ragged(
                folded[keep_mask], lengths_to_offsets(sum_segments(keep_mask, offsets))
            )
        )
    )


@cache
def _deobfuscated_seed_index() -> KeyIndex:
    """Index the deobfuscated seed words, excluding those under four letters, which collide with harmless words."""
    words = _deobfuscate_words([SEED_WORDS.encode()])
    return KeyIndex(distinct(words.hashes[words.ends - words.starts >= 4]))


@cache
def _build_word_index(listing: str) -> KeyIndex:
    return KeyIndex(distinct(Words([listing.encode()]).hashes))


def _flag_between(
    target_mask: np.ndarray, neighbour_mask: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Flag the elements of `target_mask` whose two neighbours in the same text are both set in `neighbour_mask`."""
    is_boundary = np.zeros(len(target_mask) + 1, bool)
    is_boundary[offsets] = True
    return (
        target_mask
        & np.roll(neighbour_mask, 1)
        & np.roll(neighbour_mask, -1)
        & ~is_boundary[:-1]
        & ~is_boundary[1:]
    )


def _flag_nearby(
    target_mask: np.ndarray, neighbour_mask: np.ndarray, words: Words
) -> np.ndarray:
    """Flag the words in `target_mask` that are within `PROXIMITY_WORDS` of a `neighbour_mask` word in the same text."""
    positions = np.flatnonzero(target_mask)
    prefix_sums = lengths_to_offsets(neighbour_mask)
    window_starts = np.maximum(
        positions - PROXIMITY_WORDS, words.offsets[words.owners[positions]]
    )
    window_ends = np.minimum(
        positions + PROXIMITY_WORDS + 1, words.offsets[words.owners[positions] + 1]
    )
    is_near = np.zeros(len(target_mask), bool)
    is_near[positions] = prefix_sums[window_ends] > prefix_sums[window_starts]
    return is_near
