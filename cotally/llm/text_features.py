"""Language-agnostic structural features computed over the full text; see :mod:`.quality`."""

import unicodedata

import numpy as np
import pyarrow as pa

from cotally.llm.batches import dictionary_encode_words

_N_CHAR_CLASSES = 9
_LOWER, _UPPER, _CASELESS, _DIGIT, _SPACE, _NEWLINE, _STOP, _PAUSE, _SYMBOL = range(
    _N_CHAR_CLASSES
)
_N_TEXT_STATS = 10
N_FEATURES = _N_CHAR_CLASSES**2 + _N_TEXT_STATS

# Characters are counted in chunks of this size to avoid allocating large arrays for very long texts.
_CHUNK_CHARS = 2**20
# Word count at which a text's features get a reliability weight of 0.5.
_SHORT_TEXT_WORDS = 25


def _classify_char(character: str) -> int:
    if character.isspace():
        return _NEWLINE if character in "\n\r" else _SPACE
    if character in ".!?。！？":
        return _STOP
    if character in ",;:'\"()-，、":
        return _PAUSE
    category = unicodedata.category(character)
    if category[0] in "LM":
        return {"Ll": _LOWER, "Lu": _UPPER}.get(category, _CASELESS)
    return _DIGIT if category[0] == "N" else _SYMBOL


# Character class of each Basic Multilingual Plane code point. Higher code points map to the last entry, a symbol.
_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(2**16)], np.uint8
)


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_FEATURES`` features per non-null text. The last is a reliability weight from 0 to 1."""
    matrix = np.empty((len(texts), N_FEATURES))
    _, word_ids, offsets = dictionary_encode_words(texts)
    for row, text, start, stop in zip(matrix, texts.to_pylist(), offsets, offsets[1:]):
        row[:-_N_TEXT_STATS] = np.sqrt(
            _count_char_class_bigrams(text) / max(len(text) - 1, 1)
        )
        row[-_N_TEXT_STATS:] = _compute_text_stats(text, word_ids[start:stop])
    return matrix


def _count_char_class_bigrams(text: str) -> np.ndarray:
    """Count the occurrences of each ordered pair of adjacent character classes."""
    counts = np.zeros(_N_CHAR_CLASSES**2)
    for start in range(0, len(text), _CHUNK_CHARS):
        classes = _CHAR_CLASS_TABLE.take(
            np.frombuffer(
                text[start : start + _CHUNK_CHARS + 1].encode("utf-32-le"), "<u4"
            ),
            mode="clip",
        )
        counts += np.bincount(
            classes[:-1] * _N_CHAR_CLASSES + classes[1:], minlength=len(counts)
        )
    return counts


def _compute_text_stats(text: str, word_ids: np.ndarray) -> list[float]:
    """Compute text, word and line lengths, word and line repetition ratios, and the reliability weight."""
    sorted_ids = np.sort(word_ids)
    lines = text.split("\n")
    n_words = max(len(word_ids), 1)
    n_lines = len(lines)
    run_bounds = np.flatnonzero(
        np.concatenate([[True], sorted_ids[1:] != sorted_ids[:-1], [True]])
    )
    repeat_counts = np.sort(run_bounds[1:] - run_bounds[:-1] - 1)
    return [
        *np.log1p([len(word_ids), len(text) / n_words, len(word_ids) / n_lines]),
        repeat_counts.sum() / n_words,
        repeat_counts[-1:].sum() / n_words,
        repeat_counts[-10:].sum() / n_words,
        np.count_nonzero(repeat_counts) / len(repeat_counts),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        len(word_ids) / (len(word_ids) + _SHORT_TEXT_WORDS),
    ]
