"""Generate random out-of-distribution text for training a model to reject unknown languages."""

import unicodedata
from collections import Counter
from collections.abc import Iterable
from string import ascii_letters, ascii_lowercase, digits

import numpy as np

# Alphabets of encoded data: base64, hexadecimal, and random identifiers.
_ENCODINGS = (
    ascii_letters + digits + "+/",
    digits + "abcdef",
    ascii_lowercase + digits,
)
# Code point ranges: non-Latin scripts that take two bytes in UTF-8, Asian scripts, and ideographs and Hangul.
_SCRIPT_RANGES = (range(0x370, 0x800), range(0x800, 0x3400), range(0x3400, 0xD800))
_BLOCK_SIZE = 128
# A code point block counts as used if it contains at least this fraction of a language's characters.
_MIN_SCRIPT_SHARE = 0.002


def generate_foreign_texts(
    language_samples: Iterable[str], count: int, length: int, seed: int
) -> list[str]:
    """Generate random texts from encoding alphabets and from scripts that the language samples do not use."""
    used_blocks = set()
    for sample in language_samples:
        block_counts = Counter(
            ord(character) // _BLOCK_SIZE
            for character in sample
            if not character.isascii()
        )
        used_blocks |= {
            block
            for block, n_chars in block_counts.items()
            if n_chars >= _MIN_SCRIPT_SHARE * len(sample)
        }
    alphabet_groups = [
        list(_ENCODINGS),
        *filter(
            None,
            (
                _unused_alphabets(code_points, used_blocks)
                for code_points in _SCRIPT_RANGES
            ),
        ),
    ]
    rng, texts = np.random.default_rng(seed), []
    for i in range(count):
        alphabets = alphabet_groups[i % len(alphabet_groups)]
        alphabet = alphabets[rng.integers(len(alphabets))]
        if not alphabet.isascii() and rng.integers(2):
            alphabet += " " * (len(alphabet) // 5) + ",." * (len(alphabet) // 60)
        texts.append(
            "".join(
                alphabet[char_idx]
                for char_idx in rng.integers(len(alphabet), size=length)
            )
        )
    return texts


def _unused_alphabets(code_points: range, used_blocks: set[int]) -> list[str]:
    """Return a string of letters for each code point block that no language uses."""
    letters_by_block = {}
    for code_point in code_points:
        if code_point // _BLOCK_SIZE not in used_blocks and unicodedata.category(
            chr(code_point)
        ).startswith("L"):
            letters_by_block.setdefault(code_point // _BLOCK_SIZE, []).append(
                chr(code_point)
            )
    return list(map("".join, letters_by_block.values()))
