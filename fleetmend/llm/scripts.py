"""Unicode script ranges and segmentation of text into single-script words."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetmend.llm.arrays import code_points, lengths_to_offsets, is_run_start

# Unicode blocks of the common scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Script ids follow the order above; all unlisted scripts share one extra id.
N_SCRIPTS = len(SCRIPT_RANGES) + 1

_WORD_SEPARATOR = -1


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: runs of same-script letters and their combining marks."""

    characters: (
        np.ndarray
    )  # all texts, lowercased, with non-word characters replaced by spaces
    starts: np.ndarray  # offset of each word in ``characters``
    lengths: np.ndarray
    scripts: np.ndarray
    text_starts: (
        np.ndarray
    )  # offset of each text in ``characters``, plus the final end offset

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        """Split the texts into words."""
        points = code_points(f" {' '.join(texts)} ")
        script_lookup, lowercase, is_letter = _build_character_tables(points)
        scripts = script_lookup[points]
        starts = np.flatnonzero(is_run_start(scripts))
        lengths = np.diff(starts, append=len(points))
        is_word = np.logical_or.reduceat(is_letter[points], starts)
        starts = starts[is_word]
        text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        return cls(
            lowercase[points], starts, lengths[is_word], scripts[starts], text_starts
        )


def _build_character_tables(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build script, lowercase and is-letter lookup tables for the code points in the input."""
    counts = np.bincount(points)
    script_lookup = np.full(len(counts), N_SCRIPTS - 1, np.int8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            script_lookup[first : last + 1] = script_id
    lowercase = np.full(len(counts), ord(" "), np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(point))[0]
        if category in "LM":
            lowercase[point], is_letter[point] = (
                ord(chr(point).lower()[0]),
                category == "L",
            )
        else:
            script_lookup[point] = _WORD_SEPARATOR
    return script_lookup, lowercase, is_letter
