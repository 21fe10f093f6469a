"""Lexicon and regex labeling functions for toxicity, and feature extraction for the classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import PLAIN_TRANSLATION, split_words

# Abusive English words by category. Lexicons for other languages are mined from labeled documents.
SEED_LEXICONS = {
    "insults": """clown cretin dimwit dumb fool idiot idiotic idiots imbecile jerk loser losers
        moron moronic morons stupid""".split(),
    "contempt": """degenerate despicable disgusting filth garbage parasite pathetic scum subhuman
        trash vermin vile worthless""".split(),
    "profanity": """asshole bastard bitch bullshit crap dickhead fuck fucked fucker fucking piss
        prick shit shitty wanker""".split(),
}

# RE2 patterns for abusive language that single-word lookups miss.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such)?(?: an?)? (?:idiot|moron|loser|fool|freak)",
    "threat": r"(?i)\b(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy|strangle) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!!",
}

# A term is a lowercase word or a stem, i.e. a fixed-length prefix followed by `*`.
_STEM_LENGTHS = (4, 6)
# Each lexicon has three rules: any hit, multiple hits, and over one hit per this many words.
_RULES = ("any", "repeated", "dense")
_DENSITY_WINDOW_WORDS = 100
# Counts are normalized by sqrt(word count + this constant) to avoid extreme values in short texts.
_SMOOTHING_WORDS = 20


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the lowercase words and their stems of each length (null if a word is too short)."""
    words = pc.utf8_lower(words.cast(pa.string()))
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), stem_length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
            ),
            None,
        )
        for stem_length in _STEM_LENGTHS
    ]
    return [words, *stems]


@dataclass(frozen=True)
class VotesAndFeatures:
    """A `votes` matrix with one row per text, and a sparse feature matrix in COO format."""

    votes: np.ndarray
    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray


class LabelingFunctions:
    """All labeling functions. Features are the match rates of each term, lexicon and pattern."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], extra_terms: Sequence[str]
    ):
        lexicons = {
            **lexicons,
            "all": [term for terms in lexicons.values() for term in terms],
        }
        self.names = [f"{name}: {rule}" for rule in _RULES for name in lexicons] + list(
            PATTERNS
        )
        self._terms = pa.array(sorted({*lexicons["all"], *extra_terms}), pa.string())
        terms = self._terms.to_numpy(zero_copy_only=False)
        self._membership = np.stack(
            [np.isin(terms, lexicon) for lexicon in lexicons.values()], axis=1
        )
        self.feature_count = len(terms) + len(lexicons) + len(PATTERNS)

    def examine(self, texts: pa.Array) -> VotesAndFeatures:
        """Compute votes and features for `texts` without truncation. Texts must be non-null."""
        words = split_words(texts, PLAIN_TRANSLATION)
        positions, term_ids = self._occurrences(*words.distinct())
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1

        def count_hits(in_lexicon: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(
                    np.unique(positions[in_lexicon[term_ids]]), words.bounds
                )
            )

        hits = np.stack(
            [count_hits(in_lexicon) for in_lexicon in self._membership.T], axis=1
        )
        matches = np.stack(
            [pc.match_substring_regex(texts, regex) for regex in PATTERNS.values()], 1
        )
        is_dense = hits * _DENSITY_WINDOW_WORDS > words.per_text[:, None]
        votes = np.hstack([hits > 0, hits > 1, is_dense, matches])

        match_counts = np.hstack([hits, matches])
        rows, columns = np.nonzero(match_counts)
        flat_indices = np.append(text_indices, rows) * self.feature_count
        flat_indices += np.append(term_ids, len(self._terms) + columns)
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        counts = np.bincount(
            inverse, np.append(np.ones(len(term_ids)), match_counts[rows, columns])
        )
        text_indices, feature_indices = np.divmod(flat_indices, self.feature_count)
        rates = counts * np.sqrt(
            _DENSITY_WINDOW_WORDS / (words.per_text[text_indices] + _SMOOTHING_WORDS)
        )
        return VotesAndFeatures(votes, text_indices, feature_indices, rates)

    def _occurrences(
        self, vocabulary: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and term ID of each occurrence of a known term."""
        positions, term_ids = [], []
        for terms in extract_terms(vocabulary):
            ids = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()[indices]
            positions.append(np.flatnonzero(ids >= 0))
            term_ids.append(ids[positions[-1]])
        return np.concatenate(positions), np.concatenate(term_ids)
