"""Dense text features for toxicity detection: lexicon hits, second-person targeting, capitalization and obfuscation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.words import Words, byte_table, count_per_text, to_line_buffer

# Common insults in English, German, Spanish and French. Additional terms are learned from the labels.
INSULTS = """
    asshole bastard bitch clown creep disgusting dumb filth fool freak fuck garbage idiot imbecile jerk loser moron
    pathetic scum shit stupid trash ugly useless vermin worthless
    abschaum arschloch depp dumm trottel versager vollidiot
    asqueroso basura estúpido gilipollas idiota imbécil pendejo
    abruti connard crétin imbécile minable ordure salaud
"""

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself u ur du dich dir dein deine euch tú tu tus usted ustedes vosotros toi vous votre
"""

# Word prefixes of these byte lengths serve as stems, which catches unseen forms of a known word.
STEM_BYTES = range(4, 9)

# A hit within this many words of a second-person pronoun counts as targeting the reader.
NEARBY_WORDS = 4

# Hits are counted separately for each of these minimum weights.
_TIERS = (0.01, 0.5, 0.7)

_LETTER = byte_table(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)))
_LEET_TO_LETTER = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_LEET_SYMBOL = byte_table(b"013457@$!*")
_UPPERCASE = byte_table(bytes(range(ord("A"), ord("Z") + 1)))
_PUNCTUATION_CLASSES = [byte_table(marks) for marks in (b"!", b"?", b"#$%&*@", b".,;:")]

# UTF-8 lead bytes of non-ASCII symbols, punctuation and emoji, mapped to their sequence lengths.
_SYMBOL_WIDTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes (``terms``) with their ``weights`` in [0, 1]."""

    terms: np.ndarray
    weights: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the hashes that match a term with positive weight."""
        prefilter = np.zeros(2**20, bool)
        prefilter[self.terms >> 44] = True
        candidates = np.flatnonzero(prefilter[(hashes >> 44).view(np.int64)])
        term_indices = np.searchsorted(self.terms[:-1], hashes[candidates])
        is_hit = (self.terms[term_indices] == hashes[candidates]) & (
            self.weights[term_indices] > 0
        )
        return candidates[is_hit], self.weights[term_indices[is_hit]]


class NormalizedWords:
    """Lowercased words of a text batch, with leetspeak (``St00pid``) and elongation (``iiidiot``) normalized."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        data, offsets = to_line_buffer(pc.utf8_lower(texts))
        in_word = _LETTER[data]
        for lead_byte, width in _SYMBOL_WIDTH_BY_LEAD_BYTE.items():
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
                False
            )

        # Treat up to two leetspeak symbols as letters when a letter follows them.
        leet_positions = np.flatnonzero(_LEET_SYMBOL[data])
        for _ in range(2):
            in_word[leet_positions] = in_word[leet_positions + 1]
        leet_positions = leet_positions[in_word[leet_positions]]
        data[leet_positions] = _LEET_TO_LETTER[data[leet_positions]]

        triple_starts = np.flatnonzero(
            (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]) & in_word[2:]
        )
        repeats = np.union1d(triple_starts + 1, triple_starts + 2)
        self._disguises = [
            np.diff(np.searchsorted(positions, offsets))
            for positions in (leet_positions, repeats)
        ]
        offsets = offsets - np.searchsorted(repeats, offsets)
        self.words = words = Words(
            np.delete(data, repeats), offsets, np.delete(in_word, repeats)
        )

        self.stemmed, self.stems = words.beginnings(STEM_BYTES)

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all words and stems, and the index of the text each belongs to."""
        text_indices = self.words.owners
        return np.concatenate([self.words.hashes, self.stems]), np.concatenate(
            [text_indices, text_indices[self.stemmed]]
        )

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return a feature matrix with one row per text, using the built-in word lists and the learned ``lexicon``."""
        words = self.words
        n_words = np.maximum(self.words.counts, 1)
        pronouns = _build_lexicon(SECOND_PERSON).find(words.hashes)[0]
        windows = np.clip(
            pronouns[:, None] + np.arange(-NEARBY_WORDS, NEARBY_WORDS + 1),
            0,
            len(words.owners) - 1,
        )
        near_pronoun = windows[words.owners[windows] == words.owners[pronouns, None]]

        def sum_per_text(
            word_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(words.owners[word_indices], weights, len(n_words))

        # Pool built-in and learned terms into one cross-language signal that can be learned from few labels.
        insults = _build_lexicon(INSULTS).find(words.hashes)[0]
        pooled = np.zeros(len(words.owners))
        (word_hits, word_weights), (stem_hits, stem_weights) = lexicon.find(
            words.hashes
        ), lexicon.find(self.stems)
        for hits, weights in (
            (insults, 1.0),
            (word_hits, word_weights),
            (self.stemmed[stem_hits], stem_weights),
        ):
            np.maximum.at(pooled, hits, weights)

        columns = [np.log(n_words), sum_per_text(pronouns) / n_words]
        columns += [
            sum_per_text(insults),
            sum_per_text(insults) / n_words,
            sum_per_text(insults, np.isin(insults, near_pronoun)),
        ]
        for hits, weights in (
            (word_hits, word_weights),
            (np.flatnonzero(pooled), pooled[pooled > 0]),
        ):
            max_weights = np.zeros(len(n_words))
            np.maximum.at(max_weights, words.owners[hits], weights)
            columns += [
                max_weights,
                sum_per_text(hits, weights * np.isin(hits, near_pronoun)),
            ]
            columns += [
                sum_per_text(hits[weights >= tier]) / scale
                for tier in _TIERS
                for scale in (1, n_words)
            ]

        is_letter = words.ends - words.starts == 1
        spelt_out = (
            is_letter[:-2]
            & is_letter[1:-1]
            & is_letter[2:]
            & (words.owners[:-2] == words.owners[2:])
        )
        columns += [
            count / n_words
            for count in (*self._disguises, sum_per_text(np.flatnonzero(spelt_out)))
        ]

        data, offsets = to_line_buffer(self._texts)
        is_upper = _UPPERCASE[data]
        for mask in (
            is_upper,
            is_upper[:-1] & is_upper[1:],
            *(table[data] for table in _PUNCTUATION_CLASSES),
        ):
            columns.append(count_per_text(mask, offsets) / np.diff(offsets))
        return np.column_stack(columns)


def _build_lexicon(words: str) -> Lexicon:
    terms = np.unique(NormalizedWords(pa.array([words])).words.hashes)
    return Lexicon(terms, np.ones(len(terms)))
