"""Keyed permutations as SQL expressions: Feistel networks with SHA-2 as the round function.

Each round adds a keyed hash of one half to the other half. Decryption runs the rounds in reverse
and subtracts instead. The ``tweak`` selects a separate permutation for each kind of value.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass
from functools import cache
from unicodedata import ucd_3_2_0

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.values import let

ROUNDS = 10
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


@cache
def other_alphabets() -> list[tuple[int, int, int]]:
    """Return (first code point, size, step) for each range of same-category non-ASCII letters.

    The step is 2 where uppercase and lowercase letters alternate. Character data is pinned to
    Unicode 3.2 so that pseudonyms stay stable.
    """
    categories = {code: ucd_3_2_0.category(chr(code)) for code in range(0x80, 0x10000)}
    letters = {
        code: category
        for code, category in categories.items()
        if category.startswith("L")
    }
    ranges = []
    for start in sorted(letters):
        if (category := letters.get(start)) is not None:
            step = 1 if letters.get(start + 1) == category else 2
            size = 0
            while letters.get(start + size * step) == category:
                del letters[start + size * step]
                size += 1
            ranges += [(start, size, step)] if size > 1 else []
    return ranges


def _shift_non_ascii_letter(character: Column, offset: Column) -> Column:
    """Rotate ``character`` within its ``other_alphabets`` range; leave it as is if it has none."""
    code = F.ascii(character)
    ranges = F.from_json(
        F.lit(json.dumps(other_alphabets(), separators=",:")), "array<array<int>>"
    )

    def contains_code(span: Column) -> Column:
        return (code - span[0]).between(0, (span[1] - 1) * span[2]) & (
            (code - span[0]) % span[2] == 0
        )

    def shift_in_range(span: Column) -> Column:
        shifted_code = span[0] + F.pmod(
            code - span[0] + offset * span[2], span[1] * span[2]
        )
        return F.decode(F.unhex(F.lpad(F.hex(shifted_code), 4, "0")), "UTF-16BE")

    return F.coalesce(
        F.get(F.transform(F.filter(ranges, contains_code), shift_in_range), 0),
        character,
    )


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving encryption with ``key``, or decryption if ``inverse`` is set."""

    key: str
    inverse: bool = False

    def number(
        self, value: Column, left_size: int, right_size: int, tweak: str
    ) -> Column:
        """Permute integers in the range ``[0, left_size * right_size)``."""

        def add_digest(half: Column, digest: Column, size: int) -> Column:
            return F.pmod(half + self._signed(F.substring(digest, 1, 15)), F.lit(size))

        def permute(number: Column) -> Column:
            right = number % right_size
            halves = F.array(((number - right) / right_size).cast("long"), right)
            return self._network(halves, add_digest, (left_size, right_size), tweak)

        return let(
            let(value.cast("long"), permute), lambda out: out[0] * right_size + out[1]
        )

    def characters(self, value: Column, tweak: str, any_script: bool = False) -> Column:
        """Permute strings of up to 64 characters, preserving their format.

        Digits stay digits, letters keep their case and script, and other characters do not change.
        Non-ASCII letters are permuted only if ``any_script`` is set.
        """

        def add_digest(half: Column, digest: Column, _size: None) -> Column:
            def shift_character(character: Column, index: Column) -> Column:
                offset = self._signed(F.substring(digest, 4 * index + 1, F.lit(4)))
                result = character
                if any_script:
                    shifted_non_ascii = _shift_non_ascii_letter(character, offset)
                    result = F.when(
                        F.ascii(character) > 127, shifted_non_ascii
                    ).otherwise(result)
                for alphabet in ALPHABETS:
                    base_code = ord(alphabet[0])
                    shifted_index = F.pmod(
                        F.ascii(character) - base_code + offset, F.lit(len(alphabet))
                    )
                    in_alphabet = character.between(alphabet[0], alphabet[-1])
                    result = F.when(
                        in_alphabet, F.char(shifted_index + base_code)
                    ).otherwise(result)
                return result

            return F.array_join(F.transform(F.split(half, ""), shift_character), "")

        def permute(text: Column) -> Column:
            midpoint = F.shiftright(F.length(text), 1)
            halves = F.array(F.left(text, midpoint), F.substr(text, midpoint + 1))
            return F.array_join(
                self._network(halves, add_digest, (None, None), tweak), ""
            )

        return let(value, permute)

    def _network(self, halves: Column, add_digest, sizes: tuple, tweak: str) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def update_half(side: int) -> Column:
                hash_inputs = (
                    F.lit(self.key),
                    F.lit(tweak),
                    round_index,
                    state[1 - side],
                )
                digest = F.sha2(F.concat_ws("|", *hash_inputs), 512)
                return let(
                    digest,
                    lambda bound_digest: add_digest(
                        state[side], bound_digest, sizes[side]
                    ),
                )

            even = F.array(update_half(0), state[1])
            odd = F.array(state[0], update_half(1))
            return F.when(round_index % 2 == 0, even).otherwise(odd)

        round_bounds = (ROUNDS - 1, 0) if self.inverse else (0, ROUNDS - 1)
        return F.aggregate(F.sequence(*map(F.lit, round_bounds)), halves, apply_round)

    def _signed(self, hex_digits: Column) -> Column:
        return F.conv(hex_digits, 16, 10).cast("long") * (-1 if self.inverse else 1)
