"""Split texts into fragments that byte-pair encoding (BPE) can process independently.

Every BPE merge produces a vocabulary token. If a byte pair does not occur in any token, no merge can
span it, so the text can be split there without changing its encoding. These forced boundaries
supplement the tokenizer's word boundaries. They split text that has no word breaks, such as
encoded data and scripts written without spaces.
"""

import re

import numpy as np

from sectorscope.llm.vocabulary import SPACE, Vocabulary

# Contraction suffixes that the pre-tokenizer regex treats as separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def find_fragment_bounds(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return each fragment's start offset, followed by the end offset. Each special token is its own fragment."""
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = True
    special_spans = _find_special_token_spans(data, offsets, vocabulary)
    is_hard_boundary[[offset for span in special_spans for offset in span]] = True

    is_boundary = _find_word_boundaries(data, is_hard_boundary, vocabulary)
    is_boundary[1:-1] |= find_forced_boundaries(data, vocabulary)
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def find_forced_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that do not occur in any vocabulary token."""
    return ~vocabulary.joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    raw = data.tobytes()
    matched_tokens = sorted(
        (token for token in vocabulary.special_ids if token in raw),
        key=len,
        reverse=True,
    )
    if not matched_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, matched_tokens)))
    return [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(raw, start, end)
    ]


def _find_word_boundaries(
    data: np.ndarray, is_hard_boundary: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return a mask of word start offsets under byte-level pre-tokenizer rules. Words never cross a hard boundary.

    A word is a run of letters, numbers, whitespace or other characters. If more text follows a
    whitespace run, its last character is split off; if that is a space, it prefixes the next word.
    An apostrophe at the start of a word forms a separate word with an English contraction suffix.
    """
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    char_classes = vocabulary.character_classes.take(codes)
    is_space = char_classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[byte_offsets[1:]]
    is_word_start = np.ones(len(codes), bool)
    is_word_start[1:] = (char_classes[1:] != char_classes[:-1]) & (codes[:-1] != 0x20)
    is_word_start[:-1] |= is_last_space

    is_boundary = is_hard_boundary.copy()
    is_boundary[byte_offsets[is_word_start]] = True
    for contraction in _CONTRACTION.finditer(data.tobytes()):
        start, end = contraction.span()
        if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
            is_boundary[start + 1], is_boundary[end] = False, True
    return is_boundary
