"""Password strength estimation based on Wheeler's zxcvbn (2016).

Models an attacker who tries dictionary words, dates, repeats and keyboard walks before brute
force. The cost of a value is that of its cheapest segmentation into these patterns, measured in
bits (log2 of the number of guesses).
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import accumulate, pairwise
from math import inf, log2
from typing import NamedTuple

# Common passwords and placeholder secrets used in examples, most likely first.
COMMON_WORDS = """
    password secret token key admin test changeme example your here api pass default welcome
    letmein login root user dummy sample placeholder redacted hidden none null true false
    undefined required string value insert replace todo fake demo local master dragon monkey
    iloveyou football baseball sunshine princess shadow superman trustno hello freedom whatever
""".split()
# US keyboard rows (unshifted and shifted), plus the alphabet as a single-row layout.
KEYBOARD_LAYOUTS = (
    (
        ("`1234567890-=", "~!@#$%^&*()_+"),
        (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
        (" asdfghjkl;'", ' ASDFGHJKL:"'),
        (" zxcvbnm,./", " ZXCVBNM<>?"),
    ),
    ((string.ascii_lowercase, string.ascii_uppercase),),
)
KEY_POSITIONS = [
    {
        key: (row, column)
        for row, shift_levels in enumerate(layout)
        for keys in shift_levels
        for column, key in enumerate(keys)
        if key != " "
    }
    for layout in KEYBOARD_LAYOUTS
]
ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Maps uppercase letters and leetspeak substitutions to lowercase letters.
UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + "4@310$57", string.ascii_lowercase + "aaeiosst"
)
YEAR_PATTERN = re.compile(r"(?:19|20)[0-9]{2}")
DATE_PATTERNS = [
    re.compile(rf"{first}(?P<gap>[-/._]?){second}(?P=gap){third}")
    for year, month, day in [
        (rf"(?P<y>{YEAR_PATTERN.pattern})", "(?P<m>[0-9]{2})", "(?P<d>[0-9]{2})")
    ]
    for first, second, third in [
        (year, month, day),
        (day, month, year),
        (month, day, year),
    ]
]

# Per-segment cost of guessing which of the five pattern types comes next.
PATTERN_BITS = log2(5)
YEAR_BITS = log2(200)
DAY_BITS = log2(366 * len(DATE_PATTERNS))
SEPARATORS, SEPARATOR_BITS = "-_. ", 2.0
MIN_SEGMENT_LENGTH = 3
# Keyboard walks up to this length may end at any key; longer ones only where the walk ends.
SHORT_WALK_LENGTH = 20


class Segment(NamedTuple):
    """A substring from ``start`` to ``end`` (exclusive) matched by a single ``pattern``."""

    pattern: str
    start: int
    end: int
    bits: float


class GuessCostModel:
    """An attacker model whose dictionary is ``COMMON_WORDS`` then ``words``, most likely first."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys([*COMMON_WORDS, *(word.lower() for word in words)])
        self._word_bits = {
            word: log2(rank) for rank, word in enumerate(ranked_words, start=1)
        }
        self._longest_word = max(map(len, ranked_words))

    def segmentation(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, computed in near-linear time."""
        matches_by_end: list[list[Segment]] = [[] for _ in range(len(value) + 1)]
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        bits_per_char = estimate_bits_per_character(value)
        cost, last_segment = [0.0], [None]
        # Brute force has a constant cost per character, so only the best start needs tracking.
        brute_start = 0
        for end in range(1, len(value) + 1):
            if (
                cost[end - 1]
                < cost[brute_start] + (end - 1 - brute_start) * bits_per_char
            ):
                brute_start = end - 1
            brute_segment = Segment(
                "brute_force", brute_start, end, (end - brute_start) * bits_per_char
            )
            best = min(
                [*matches_by_end[end], brute_segment],
                key=lambda segment: cost[segment.start] + segment.bits,
            )
            last_segment.append(best._replace(bits=best.bits + PATTERN_BITS))
            cost.append(cost[best.start] + last_segment[end].bits)
        segments, end = [], len(value)
        while end:
            segments.append(last_segment[end])
            end = last_segment[end].start
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield all dictionary word, repeat, date and keyboard walk matches in ``value``."""
        yield from self._words(value)
        yield from self._repeats(value)
        yield from _find_dates(value)
        yield from _find_keyboard_walks(value)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(UNLEET_TABLE)
        for start in range(len(value)):
            max_end = min(start + self._longest_word, len(value))
            for end in range(start + MIN_SEGMENT_LENGTH, max_end + 1):
                if normalized[start:end] in self._word_bits:
                    bits = self._bits_as_word(value[start:end])
                    yield Segment("word", start, end, bits)
                    if end < len(value) and value[end] in SEPARATORS:
                        yield Segment("word", start, end + 1, bits + SEPARATOR_BITS)

    def _bits_as_word(self, token: str) -> float:
        normalized = token.translate(UNLEET_TABLE)
        num_substitutions = sum(
            original != letter for original, letter in zip(token, normalized)
        )
        variation_bits = (
            1 if token == normalized.upper() else min(2 * num_substitutions, len(token))
        )
        return self._word_bits.get(normalized, inf) + variation_bits

    def _repeats(self, value: str) -> Iterator[Segment]:
        bits_per_char = estimate_bits_per_character(value)
        for run_start, end, period in find_periodic_runs(value):
            for start in range(run_start, end - 2 * period + 1):
                count = (end - start) // period
                unit_bits = period * bits_per_char
                if period <= self._longest_word:
                    unit_bits = min(
                        unit_bits, self._bits_as_word(value[start : start + period])
                    )
                yield Segment(
                    "repeat", start, start + count * period, unit_bits + log2(count)
                )


def find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and shortest period of each maximal run spanning at least two periods.

    The first repetition of a run always covers an index that is a multiple of its period, so only
    those indices are checked.
    """
    reversed_value = value[::-1]
    seen = set()
    size = len(value)
    for period in range(1, size // 2 + 1):
        end = 0
        for pos in range(0, size - period, period):
            if pos + period >= end and value[pos] == value[pos + period]:
                start = pos - _common_prefix_length(
                    reversed_value, size - pos, size - pos - period
                )
                end = pos + period + _common_prefix_length(value, pos, pos + period)
                if end - start >= 2 * period and (start, end) not in seen:
                    seen.add((start, end))
                    yield start, end, period


def _common_prefix_length(text: str, left_start: int, right_start: int) -> int:
    """Return the common prefix length of two suffixes of ``text``, using galloping search."""
    length, stride = 0, 1
    while stride:
        left = left_start + length
        right = right_start + length
        in_bounds = max(left, right) + stride <= len(text)
        if in_bounds and text.startswith(text[left : left + stride], right):
            length, stride = length + stride, 2 * stride
        else:
            stride //= 2
    return length


def estimate_bits_per_character(value: str) -> float:
    """Estimate the brute-force cost per character from the character classes in ``value``."""
    unique_chars = set(value)
    charsets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
    )
    alphabet_size = sum(
        len(charset) for charset in charsets if unique_chars.intersection(charset)
    )
    return log2(max(alphabet_size + len(unique_chars.difference(*charsets)), 10))


def _find_dates(value: str) -> Iterator[Segment]:
    for start in range(len(value)):
        if YEAR_PATTERN.match(value, start):
            yield Segment("date", start, start + 4, YEAR_BITS)
        for pattern in DATE_PATTERNS if value[start].isdigit() else ():
            if (match := pattern.match(value, start)) and _is_valid_date(
                *match.group("y", "m", "d")
            ):
                separator_bits = SEPARATOR_BITS if match["gap"] else 0
                yield Segment(
                    "date", start, match.end(), YEAR_BITS + DAY_BITS + separator_bits
                )


def _is_valid_date(*parts: str) -> bool:
    try:
        date(*map(int, parts))
    except ValueError:
        return False
    return True


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    for key_positions in KEY_POSITIONS:
        coords = [key_positions.get(character) for character in value]
        steps = [
            a and b and (b[0] - a[0], b[1] - a[1]) for a, b in zip(coords, coords[1:])
        ]
        cumulative_turns = list(
            accumulate((a != b for a, b in pairwise(steps)), initial=0)
        )
        last_step = None
        for start in reversed(range(len(steps))):
            if steps[start] not in ADJACENT_KEY_OFFSETS:
                last_step = None
                continue
            last_step = start if last_step is None else last_step
            for end_step in [
                *range(start, min(start + SHORT_WALK_LENGTH - 1, last_step)),
                last_step,
            ]:
                if (length := end_step + 2 - start) >= MIN_SEGMENT_LENGTH:
                    turns = 1 + cumulative_turns[end_step] - cumulative_turns[start]
                    bits = log2(len(key_positions) * length) + turns * log2(
                        2 * len(ADJACENT_KEY_OFFSETS)
                    )
                    yield Segment("keyboard_walk", start, end_step + 2, bits)
