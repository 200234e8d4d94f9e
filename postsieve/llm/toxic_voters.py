"""Lexicon and regex labeling functions that produce weak toxicity labels.

A lexicon contains whole words and stems such as `idiot*`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postsieve.llm.kernels.pieces import split_normalized_words
from postsieve.llm.kernels.ragged import Ragged

STEM_LENGTHS = (4, 5, 6, 7)

# Common abusive terms. Corpus-specific terms are mined from labeled documents.
LEXICONS = {
    "names": "idiot idiot* moron moron* stupid dumb imbecile fool loser losers clown jerk".split(),
    "contempt": "pathetic worthless disgusting useless despicable repulsive vile".split(),
    "dehumanising": "scum scum* trash garbage filth vermin parasite subhuman".split(),
    "profanity": "fuck fuck* shit shitty bitch bitch* bastard asshole crap dickhead".split(),
    "french": "abruti connard connasse crétin imbécile merde ordure salaud salope".split(),
    "german": "abschaum arschloch dummkopf mistkerl scheiße trottel vollidiot wichser".split(),
    "spanish": "cabrón estúpido estúpida gilipollas imbécil mierda pendejo escoria".split(),
}
POLITE_WORDS = (
    "thanks thank please welcome kindly sincerely merci danke gracias".split()
)

PATTERNS = {
    "attack": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|joke|disgrace)",
    "threat": r"(?i)\b(?:kill|hurt|destroy) (?:you|yourself)\b|\byou (?:should|deserve to) die\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody likes you|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)\b",
    "shouting": r"(?:[A-Z]{3,}[ ,.!]+){4}",
}


class Terms:
    """An index of the terms in a batch of texts. A word's terms are the word and its stems."""

    def __init__(self, texts: pa.Array):
        words = split_normalized_words(Ragged.from_arrow(texts))
        distinct_words = words.distinct.cast(pa.string())
        lengths = pc.utf8_length(words.distinct)
        word_ids = [np.arange(len(distinct_words))]
        terms = [distinct_words]
        for stem_length in STEM_LENGTHS:
            word_ids.append(np.flatnonzero(lengths.to_numpy() > stem_length))
            stems = pc.utf8_slice_codeunits(
                distinct_words.take(word_ids[-1]), 0, stem_length
            )
            terms.append(pc.binary_join_element_wise(stems, "*", ""))
        self.words = words.codes
        self._n_distinct = len(distinct_words)
        self._owners = np.concatenate(word_ids)
        self._terms = pa.concat_arrays(terms)

    def distinct(self) -> pa.Array:
        return self._terms.unique()

    def occurrences(
        self, lexicon: Sequence[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and lexicon index of each match. Terms must be distinct."""
        indices = (
            pc.index_in(self._terms, pa.array(lexicon, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = self._owners[indices >= 0]
        term_ids = indices[indices >= 0]
        match_counts = np.bincount(word_ids, minlength=self._n_distinct)
        terms_by_word = Ragged.from_lengths(
            term_ids[np.argsort(word_ids, kind="stable")], match_counts
        )
        positions = np.flatnonzero((match_counts > 0)[self.words.values])
        terms = terms_by_word.take(self.words.values[positions])
        return positions[terms.row_numbers], terms.values

    def counts(self, lexicon: Sequence[str] | pa.Array, *, even: bool = False) -> tuple:
        """Return sparse term counts as `(text, term, count)` arrays, sorted by text and term.

        If `even`, each word's terms are L2-normalized so long words do not outweigh short ones.
        """
        positions, term_ids = self.occurrences(lexicon)
        keys, inverse = np.unique(
            self.words.row_at(positions) << 32 | term_ids, return_inverse=True
        )
        weights = np.bincount(positions)[positions] ** -0.5 if even else None
        return keys >> 32, keys & 0xFFFFFFFF, np.bincount(inverse, weights)


class LexiconMatches:
    """The positions of the words that match each lexicon in a batch of texts."""

    def __init__(self, texts: pa.Array, abuse_lexicons: Mapping[str, Sequence[str]]):
        self.texts, self._abuse = texts, abuse_lexicons
        lexicons = {**abuse_lexicons, "courtesies": POLITE_WORDS}
        all_terms = pa.array(
            [term for lexicon in lexicons.values() for term in lexicon]
        ).unique()
        self.terms = Terms(texts)
        positions, term_ids = self.terms.occurrences(all_terms)
        self.words, self._places = self.terms.words, {}
        for name, lexicon in lexicons.items():
            in_lexicon = pc.is_in(all_terms, pa.array(lexicon, pa.string())).to_numpy(
                zero_copy_only=False
            )
            self._places[name] = positions[in_lexicon[term_ids]]

    @cached_property
    def abusive(self) -> np.ndarray:
        """The positions of the words that match any abuse lexicon."""
        return np.unique(np.concatenate([self._places[name] for name in self._abuse]))

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self.words.row_at(positions), minlength=len(self.words))

    def has(self, lexicon: str) -> np.ndarray:
        return self.per_text(self._places[lexicon]) > 0

    def tallies(self) -> np.ndarray:
        """Return match counts per text: one column per abuse lexicon, then one per pattern."""
        lexicon_counts = [
            self.per_text(np.unique(self._places[name])) for name in self._abuse
        ]
        pattern_counts = [
            pc.count_substring_regex(self.texts, pattern)
            for pattern in PATTERNS.values()
        ]
        return np.transpose([*lexicon_counts, *pattern_counts])

    def matches(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.texts, pattern).to_numpy(
            zero_copy_only=False
        )


class Labeler(NamedTuple):
    """A labeling function that votes `toxic` (1 or 0) where it `fires` and abstains elsewhere."""

    toxic: int
    fires: Callable[[LexiconMatches], np.ndarray]


def build_labelers(lexicons: Sequence[str]) -> dict[str, Labeler]:
    """Build a labeler per named lexicon and pattern, plus abuse density and politeness labelers."""
    return {
        **{
            name: Labeler(1, lambda found, name=name: found.has(name))
            for name in lexicons
        },
        **{
            name: Labeler(1, lambda found, p=p: found.matches(p))
            for name, p in PATTERNS.items()
        },
        "repeated_abuse": Labeler(1, lambda found: found.per_text(found.abusive) > 1),
        "dense_abuse": Labeler(1, lambda found: _abusive_word_ratio(found) >= 0.005),
        "burst_of_abuse": Labeler(1, _has_burst),
        "little_abuse": Labeler(0, lambda found: _abusive_word_ratio(found) < 0.001),
        "courtesy": Labeler(0, lambda found: found.has("courtesies")),
    }


def _abusive_word_ratio(found: LexiconMatches) -> np.ndarray:
    return found.per_text(found.abusive) / np.maximum(found.words.lengths, 1)


def _has_burst(found: LexiconMatches, within: int = 10) -> np.ndarray:
    in_burst = (np.diff(found.abusive) <= within) & (
        np.diff(found.words.row_at(found.abusive)) == 0
    )
    return found.per_text(found.abusive[1:][in_burst]) > 0
