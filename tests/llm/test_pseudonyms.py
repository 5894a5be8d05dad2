"""Test that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

from __future__ import annotations

import re
from datetime import datetime
from hashlib import sha512
from ipaddress import IPv4Address
from random import Random

from pyspark.sql import functions as F

from spokehouse.llm.feistel import ALPHABETS, ROUNDS, FeistelCipher, other_alphabets
from spokehouse.llm.pseudonyms import pseudonymise
from tests.llm.corpus import to_sorted_tuples, make_docs_df, make_edge_case_rows


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(int(d) << position % 2, 10))
            for position, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def iban(text: str) -> bool:
    return (
        int("".join(str(int(c, 36)) for c in (text[4:] + text[:4]).replace(" ", "")))
        % 97
        == 1
    )


def get_format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


VALID_IDENTIFIERS = {
    "4111111111111111": ("card", luhn),
    "4111-1111-1111-1111": ("card", luhn),
    "3782 822463 10005": ("card", luhn),
    "GB82 WEST 1234 5698 7654 32": ("iban", iban),
    "667-65-4320": (
        "ssn",
        lambda value: not re.match(r"000|666|9|...-00|.*-0000", value),
    ),
    "2024-02-29": ("date", lambda value: datetime.strptime(value, "%Y-%m-%d")),
    "29.02.2024": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "02/29/2024": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    "192.0.2.255": ("ip", IPv4Address),
    "+1 (202) 555-0143": ("phone", lambda value: value.startswith("+1 (")),
    "202-555-0143": ("phone", bool),
    "+442079460958": ("phone", lambda value: value.startswith("+44")),
    "Jo.Doe7@mail.example.com": (
        "email",
        lambda value: value.endswith("@mail.example.com"),
    ),
}
INVALID_IDENTIFIERS = (
    "4111111111111112 2023-02-29 666-12-3456 192.0.2.256 1.2.3.4.5 GB82WEST12345698765433 "
    "a4111111111111111"
)


def test_pseudonyms_are_valid_consistent_format_preserving_and_reversible(spark):
    rows = [
        (doc_id, f"é ({value}), or {value}.")
        for doc_id, value in enumerate(VALID_IDENTIFIERS)
    ]
    non_pii_rows = [(100, INVALID_IDENTIFIERS), *make_edge_case_rows(Random(0))]
    result_df = pseudonymise(
        make_docs_df(spark, rows + non_pii_rows), "one key"
    ).cache()
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    pseudonyms = {}
    for doc_id, (value, (kind, is_valid)) in enumerate(VALID_IDENTIFIERS.items()):
        first, second = rows_by_id[doc_id].replaced
        pseudonyms[value] = first.pseudonym
        assert first == second and first.kind == kind and is_valid(first.pseudonym)
        assert (
            rows_by_id[doc_id].text
            == f"é ({pseudonyms[value]}), or {pseudonyms[value]}."
            and pseudonyms[value] != value
        )
        assert kind == "ip" or get_format_mask(pseudonyms[value]) == get_format_mask(
            value
        )
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"])[1:] == extract_digits(
        pseudonyms["202-555-0143"]
    )
    assert pseudonyms["29.02.2024"].split(".")[::-1] == pseudonyms["2024-02-29"].split(
        "-"
    )
    assert to_sorted_tuples(
        result_df.where("size(replaced) = 0").drop("replaced")
    ) == to_sorted_tuples(non_pii_rows)

    assert to_sorted_tuples(
        pseudonymise(result_df, "one key", restore=True).drop("replaced")
    ) == to_sorted_tuples(rows + non_pii_rows)
    assert not set(
        to_sorted_tuples(
            pseudonymise(make_docs_df(spark, rows), "another key").drop("replaced")
        )
    ) & set(to_sorted_tuples(result_df.drop("replaced")))
    result_df.unpersist()


def feistel_permute(value: str, tweak: str) -> str:
    """Encrypt ``value`` with a pure-Python reference of the character-level Feistel network."""
    extra_alphabets = (
        [chr(start + step * i) for i in range(size)]
        for start, size, step in other_alphabets()
    )
    alphabet_by_char = {
        char: alphabet
        for alphabet in (*ALPHABETS, *extra_alphabets)
        for char in alphabet
    }
    halves = [value[: len(value) // 2], value[len(value) // 2 :]]
    for round_index in range(ROUNDS):
        digest = sha512(
            f"key|{tweak}|{round_index}|{halves[1 - round_index % 2]}".encode()
        ).digest()
        new_half = ""
        for i, char in enumerate(halves[round_index % 2]):
            alphabet, shift = alphabet_by_char.get(char, char), int.from_bytes(
                digest[2 * i : 2 * i + 2]
            )
            new_half += alphabet[(alphabet.index(char) + shift) % len(alphabet)]
        halves[round_index % 2] = new_half
    return "".join(halves)


def test_card_replacement_among_digit_groups_matches_sequential_scan(spark):
    def replace_cards(groups: list[str]) -> list[str]:
        if len(groups) < 4:
            return groups
        if not luhn("".join(groups[:4])):
            return groups[:1] + replace_cards(groups[1:])
        payload = feistel_permute("".join(groups[:4])[:-1], "card")
        (pseudonym,) = (
            payload + digit for digit in "0123456789" if luhn(payload + digit)
        )
        return re.findall("....", pseudonym) + replace_cards(groups[4:])

    rng = Random(1)
    lines = [[f"{rng.randrange(10_000):04d}" for _ in range(25)] for _ in range(20)]
    lines.append("1234 4111 1111 1111 1111".split())
    rows = [(i, f"order {' '.join(line)} ok") for i, line in enumerate(lines)]
    expected = [
        (i, f"order {' '.join(replace_cards(line))} ok") for i, line in enumerate(lines)
    ]
    assert expected[-1] != rows[-1]
    assert to_sorted_tuples(
        pseudonymise(make_docs_df(spark, rows), "key").drop("replaced")
    ) == to_sorted_tuples(expected)


def test_detects_identifiers_with_ambiguous_suffixes_non_latin_text_and_punctuation(
    spark,
):
    texts = [
        "BE68 5390 0754 7034",
        "BE68 5390 0754 7034 EUR",
        "1984-02-29",
        "1984-02-29T10:00:00",
        "иван.петров@example.com",
        "+12025550143",
        "+1 202-555-0143",
    ]
    result_df = pseudonymise(make_docs_df(spark, list(enumerate(texts))), "key")
    (
        account,
        account_with_currency,
        date,
        timestamp,
        email,
        plain_phone,
        formatted_phone,
    ) = (row[1] for row in to_sorted_tuples(result_df))
    assert (
        iban(account)
        and account != texts[0]
        and account_with_currency == f"{account} EUR"
    )
    assert date != texts[2] and timestamp == f"{date}T10:00:00"
    assert email == feistel_permute("иван.петров", "email") + "@example.com" != texts[4]
    assert (
        extract_digits(plain_phone)
        == extract_digits(formatted_phone)
        == "1" + feistel_permute("2025550143", "phone")
    )
    assert [
        row[1] for row in to_sorted_tuples(pseudonymise(result_df, "key", restore=True))
    ] == texts


def test_feistel_networks_are_permutations(spark):
    cipher = FeistelCipher("key")
    number_col = F.col("id")
    text_col = F.format_string(
        "%c-%d", (97 + number_col % 26).cast("int"), F.floor(number_col / 26)
    )
    result_df = spark.range(260).select(
        number_col,
        text_col,
        cipher.number(number_col, 13, 20, "t"),
        cipher.characters(text_col, "t"),
    )
    numbers, texts, encrypted_numbers, encrypted_texts = zip(*result_df.collect())
    assert sorted(encrypted_numbers) == sorted(numbers) and encrypted_numbers != numbers
    assert sorted(encrypted_texts) == sorted(texts) and encrypted_texts != texts


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result_df = pseudonymise(make_docs_df(spark, []), "key")
    assert result_df.collect() == []
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
