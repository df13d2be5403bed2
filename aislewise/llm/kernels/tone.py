"""Dense features for detecting abusive language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.batches import parent_indices
from aislewise.llm.kernels.ragged import (
    to_list_array,
    to_byte_buffer,
    from_byte_buffer,
    run_starts,
    sums,
)
from aislewise.llm.kernels.words import Words, index_in

FEATURES = (
    "insult_hits",
    "insult_density",
    "word_hits",
    "word_density",
    "word_evidence",
    "stem_hits",
    "stem_density",
    "stem_evidence",
    "best_evidence",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Built-in list of English insults, independent of the training data.
INSULTS = (
    "asshole bastard bitch clown disgusting dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum scumbag shit stupid trash worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()

STEM_MARKER = " "

_STEM_LENGTH = 4
_NEARBY_WORDS = 3
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_OBFUSCATION_PATTERN = r"\pL[0-9@$*!]+\pL|^\$\pL|^(?:\pL[.*_-]){3}"


@dataclass(frozen=True)
class Lexicon:
    """Learned terms and their evidence weights. A term is a word, or a stem followed by ``STEM_MARKER``."""

    terms: pa.Array
    evidence: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        return np.append(self.evidence, 0)[index_in(terms, self.terms)]


class NormalizedTerms:
    """The distinct words of a batch of texts, with ``plain`` forms (lowercased, leetspeak decoded) and ``stems``."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words(texts)
        self.written, self.codes = self.words.distinct()
        self.rows = parent_indices(self.words.counts)
        data, offsets = to_byte_buffer(
            pc.utf8_trim(pc.utf8_lower(self.written), _PUNCTUATION + "¡¿«»“”‘’…")
        )
        self.plain = from_byte_buffer(_LEETSPEAK_TABLE.take(data), offsets, True)
        marker, separator = (
            pa.scalar(text, pa.large_string()) for text in (STEM_MARKER, "")
        )
        self.stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.plain, 0, _STEM_LENGTH), marker, separator
        )


def distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct normalized words and stems of each text."""
    terms = NormalizedTerms(texts)
    encoded = pa.concat_arrays([terms.plain, terms.stems]).dictionary_encode()
    keys = np.sort(
        (
            terms.rows << 32
            | encoded.indices.to_numpy().reshape(2, len(terms.plain))[:, terms.codes]
        ).ravel()
    )
    keys = keys[run_starts(keys)]
    return to_list_array(
        encoded.dictionary.take(keys & 0xFFFFFFFF),
        np.bincount(keys >> 32, minlength=len(texts)),
    )


def features(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    """Compute the ``FEATURES`` vector over each full text. A text without words gets all zeros."""
    terms = NormalizedTerms(texts)
    n_words = np.maximum(terms.words.counts, 1)
    n_bytes = np.diff(terms.words.offsets)

    def find_positions(mask: np.ndarray | pa.Array) -> np.ndarray:
        return np.flatnonzero(np.asarray(mask).take(terms.codes))

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(terms.rows[positions], minlength=len(texts))

    def compute_byte_rate(mask: np.ndarray) -> np.ndarray:
        return sums(mask, n_bytes) / n_bytes

    hits = [find_positions(index_in(terms.plain, pa.array(INSULTS)) >= 0)]
    columns = {
        "insult_hits": count_per_text(hits[0]),
        "insult_density": count_per_text(hits[0]) / n_words,
    }
    for name, weights in (
        ("word", lexicon.weigh(terms.plain)),
        ("stem", lexicon.weigh(terms.stems)),
    ):
        positions, evidence = find_positions(weights > 0), np.zeros(len(texts))
        np.maximum.at(evidence, terms.rows[positions], weights[terms.codes[positions]])
        columns |= {
            f"{name}_hits": count_per_text(positions),
            f"{name}_density": count_per_text(positions) / n_words,
            f"{name}_evidence": evidence,
        }
        hits.append(positions)

    pronoun_hits = find_positions(
        index_in(terms.plain, pa.array(SECOND_PERSON_PRONOUNS)) >= 0
    )
    abusive_hits = np.unique(np.concatenate(hits))
    # Pad the positions between texts so that a proximity window never crosses a text boundary.
    pronouns, targets = (
        positions + _NEARBY_WORDS * terms.rows[positions]
        for positions in (pronoun_hits, abusive_hits)
    )
    is_near = pronouns.searchsorted(targets - _NEARBY_WORDS) < pronouns.searchsorted(
        targets + _NEARBY_WORDS + 1
    )
    data = terms.words.data
    columns |= {
        "best_evidence": np.maximum(columns["word_evidence"], columns["stem_evidence"]),
        "second_person_rate": count_per_text(pronoun_hits) / n_words,
        "second_person_proximity": count_per_text(abusive_hits[is_near])
        / np.maximum(count_per_text(abusive_hits), 1),
        "capital_rate": compute_byte_rate((data >= ord("A")) & (data <= ord("Z"))),
        "punctuation_rate": compute_byte_rate(
            np.isin(np.arange(256), list(_PUNCTUATION.encode())).take(data)
        ),
        "exclamation_rate": compute_byte_rate((data == ord("!")) | (data == ord("?"))),
        "obfuscation_rate": count_per_text(
            find_positions(
                pc.match_substring_regex(terms.written, _OBFUSCATION_PATTERN)
            )
        )
        / n_words,
    }
    matrix = np.column_stack([columns[name] for name in FEATURES]).astype(np.float64)
    return to_list_array(matrix.ravel(), np.full(len(texts), len(FEATURES)))
