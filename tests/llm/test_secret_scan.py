"""The secret scan and the guess-cost model. Every credential here is made up for the test."""

from __future__ import annotations

import re
from functools import cache
from random import Random

import pytest

from spokehouse.llm.guess_cost import (
    PATTERN_BITS,
    GuessCostModel,
    estimate_bits_per_character,
    find_periodic_runs,
)

LONG_WORD = "antidisestablishmentarianism"
MODEL = GuessCostModel(["horse", "battery", LONG_WORD])
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("horse-battery1987-03-14", ["word", "word", "date"]),
        ("zxcvbnm,", ["keyboard_walk"]),
        ("q7!q7!q7!q7!", ["repeat"]),
        ("G7$kQ2horse", ["brute_force", "word"]),
        ("G7$kQ2x9!Lp" * 4, ["repeat"]),
        (Random(0).randbytes(150).hex() * 3, ["repeat"]),
        ("abcdefghijklmnopqrstuvwxyz", ["keyboard_walk"]),
        (LONG_WORD, ["word"]),
        ("", []),
    ],
)
def test_segmentation_identifies_expected_patterns(value, patterns):
    assert [segment.pattern for segment in MODEL.segmentation(value)] == patterns


def test_finds_all_periodic_runs_with_shortest_period():
    rng = Random(2)
    for _ in range(200):
        value, expected = "".join(rng.choices("ab", k=rng.randrange(30))), {}
        for period in reversed(range(1, len(value))):
            match_mask = "".join(
                "=" if a == b else " " for a, b in zip(value, value[period:])
            )
            for run in re.finditer(f"={{{period},}}", match_mask):
                expected[run.start(), run.end() + period] = period
        assert {
            (start, end): period for start, end, period in find_periodic_runs(value)
        } == expected


def test_segmentation_has_minimum_cost():
    rng = Random(0)
    fragments = [
        "horse",
        "1999",
        "asdf",
        "aaaa",
        "x",
        "Q",
        "7",
        "-",
        "14031987",
        "abab",
        "key",
    ]
    for _ in range(60):
        value = "".join(rng.choices(fragments, k=4))
        matches, bits_per_char = list(
            MODEL.matches(value)
        ), estimate_bits_per_character(value)

        @cache
        def compute_min_cost(start: int) -> float:
            candidates = [
                (match.end, match.bits) for match in matches if match.start == start
            ]
            candidates += [
                (end, (end - start) * bits_per_char)
                for end in range(start + 1, len(value) + 1)
            ]
            return min(
                (
                    bits + PATTERN_BITS + compute_min_cost(end)
                    for end, bits in candidates
                ),
                default=0,
            )

        assert sum(
            segment.bits for segment in MODEL.segmentation(value)
        ) == pytest.approx(compute_min_cost(0))
