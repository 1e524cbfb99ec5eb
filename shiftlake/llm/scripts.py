"""Detect a character's script (writing system) from its Unicode range."""

import unicodedata
from functools import cache

# The main Unicode blocks of each script. Latin is first because it appears in words of all others.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Other": [(0x0000, 0x10FFFF)],
}
NO_LETTER = 0
SCRIPT_COUNT = len(SCRIPT_RANGES) + 1


@cache
def script_of(character: str) -> int:
    """Return a letter's 1-based script index in ``SCRIPT_RANGES``, or ``NO_LETTER`` otherwise."""
    if not character.isalpha():
        return NO_LETTER
    return next(
        script_id
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1)
        if any(first <= ord(character) <= last for first, last in ranges)
    )


@cache
def folded(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark; map all else to a space."""
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
