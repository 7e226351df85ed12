"""The features of a text that tell toxic ones apart.

They are computed inside tasks. Apart from the model's module, so that the
Python processes there don't load pandas and Spark's machine learning, which
would take some 45 MB of each for as long as it lives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.arrow_text import split_words

FEATURES = (
    "lexicon_density",
    "lexicon_weight",
    "lexicon_hits",
    "second_person_proximity",
    "obfuscated_hits",
    "obfuscation_rate",
    "capitals_rate",
    "punctuation_rate",
)
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
# Characters that are written for letters to hide a word.
_DISGUISES = str.maketrans("013457@$!|", "oieastasil")
_REACH = 3
EDGES = ".,;:!?\"'()[]{}<>*%&#-_…«»“”‘’"
_STEMS = (4, 5)


def word_terms(word: str) -> list[str]:
    """A word, and its beginnings as stems marked by a star."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) > n)]


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for texts without words."""
    order, words, offsets = split_words(texts)
    if not len(order):
        return np.zeros((len(texts), len(FEATURES)))
    lower = pc.utf8_trim(pc.utf8_lower(words), characters=EDGES)
    terms, weights = pa.array(list(lexicon), pa.string()), np.array([*lexicon.values(), 0.0])

    def weigh(values: pa.Array) -> np.ndarray:
        best = np.zeros(len(values))
        for form in (values, *(pc.binary_join_element_wise(pc.utf8_slice_codeunits(values, 0, n), "*", "") for n in _STEMS)):
            best = np.maximum(best, weights[pc.fill_null(pc.index_in(form, terms), -1).to_numpy(zero_copy_only=False)])
        return best

    weight = weigh(lower)
    odd = pc.match_substring_regex(words, r"\pL[0-9@$!|*._-]+\pL|\pL[0-9]+$").to_numpy(zero_copy_only=False)
    hidden = np.zeros(len(words))
    if odd.any():
        plain = ["".join(c for c in w.translate(_DISGUISES) if c.isalpha()) for w in lower.filter(pa.array(odd)).to_pylist()]
        hidden[odd] = weigh(pa.array(plain, pa.string()))
    you = pc.is_in(lower, pa.array(SECOND_PERSON)).to_numpy(zero_copy_only=False)[order]
    near = np.convolve(you, np.ones(2 * _REACH + 1), "same")[: len(order)] > 0 if len(order) > 2 * _REACH else np.full(len(order), you.any())
    counts = [pc.count_substring_regex(words, p).to_numpy(zero_copy_only=False)[order] for p in (r"\p{Lu}", r"\pL", r"[!?*#$%&]")]

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    n_words = np.maximum(np.diff(offsets), 1)
    hits = total(weight[order] > 0)
    capitals, letters, marks = (total(c) for c in counts)
    return np.stack(
        [
            hits / n_words,
            total(weight[order]) / n_words,
            hits,
            total((weight[order] > 0) & near) / n_words,
            total(hidden[order] > 0),
            total(odd[order]) / n_words,
            capitals / np.maximum(letters, 1),
            marks / n_words,
        ],
        axis=1,
    )
