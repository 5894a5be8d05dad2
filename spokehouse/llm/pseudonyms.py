"""Format-preserving pseudonyms for personal numbers, dates and addresses, in SQL expressions only.

A value that passes its kind's validation is replaced by another valid value of the same format,
through a permutation that the key chooses. Equal values therefore stay equal across documents,
even where they are punctuated differently, distinct ones stay distinct, and whoever holds the key
can restore them. The key is a literal of the query plan, so guard plans and event logs like it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.values import let
from spokehouse.llm.feistel import FeistelCipher

# The 73,049 days of the years 1900 to 2099, as a product of two numbers.
FIRST_DAY = date(1900, 1, 1)
DAY_FACTORS = (17, 4297)
# Social security numbers have 898 areas (1 to 899 but 666), 99 groups and 9,999 serials.
AREAS = 898
UNUSED_AREA = 666
GROUPS = 99
SERIALS = 9999
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
YEAR_PATTERN = r"(?:19|20)\d\d"
# The calling codes of one and two digits, by ITU-T E.164; all others have three.
CALLING_CODE_PATTERN = (
    r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)


class PiiType(NamedTuple):
    """How values of a kind look, and their pseudonym, which is null for one that is not valid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _interleave(gaps: Column, fills: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fills, lambda gap, fill: F.concat_ws("", gap, fill)), ""
    )


def _transform_preserving_format(
    value: Column, change: Callable[[Column], Column]
) -> Column:
    """Change the digits and capitals of ``value`` as one string, and put its punctuation back."""
    changed = let(F.regexp_replace(value, "[^0-9A-Z]", ""), change)
    return let(
        changed,
        lambda new: F.when(
            new.isNotNull(), _interleave(F.split(value, "[0-9A-Z]"), F.split(new, ""))
        ),
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    mailbox = cipher.characters(
        F.substring_index(value, "@", 1), "email", any_script=True
    )
    return F.concat(mailbox, F.lit("@"), F.substring_index(value, "@", -1))


def _append_luhn_digit(payload: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 0, doubled).otherwise(digit)

    digits = F.transform(F.split(F.reverse(payload), ""), weighted)
    total = F.aggregate(
        digits, F.lit(0), lambda so_far, digit: so_far + digit.cast("int")
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    def change(digits: Column) -> Column:
        payload = F.left(digits, F.length(digits) - 1)
        new = let(cipher.characters(payload, "card"), _append_luhn_digit)
        return F.when(_append_luhn_digit(payload) == digits, new)

    return _transform_preserving_format(value, change)


def _build_iban(country: Column, account: Column) -> Column:
    def shift_in(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    characters = F.split(F.concat(account, country, F.lit("00")), "")
    check = 98 - F.aggregate(characters, F.lit(0), shift_in)
    return F.concat(country, F.format_string("%02d", check), account)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    def change(plain: Column) -> Column:
        country = F.substring(plain, 1, 2)
        account = F.substring(plain, 5, 30)
        new = let(
            cipher.characters(account, "iban"), lambda out: _build_iban(country, out)
        )
        return F.when(
            (F.length(plain) > 14) & (_build_iban(country, account) == plain), new
        )

    # What follows an IBAN, such as its currency, can look like more of its groups.
    groups = F.split(value, " ")
    counts = F.sequence(F.size(groups), F.lit(1))
    starts = F.transform(
        counts, lambda count: F.array_join(F.slice(groups, 1, count), " ")
    )
    return F.get(
        F.array_compact(
            F.transform(
                starts, lambda start: _transform_preserving_format(start, change)
            )
        ),
        0,
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (F.split(value, "-")[part].cast("long") for part in range(3))
    area_index = area - 1 - (area > UNUSED_AREA).cast("long")
    index = (area_index * GROUPS + group - 1) * SERIALS + serial - 1

    def written(new: Column) -> Column:
        new_area = F.floor(new / (GROUPS * SERIALS)) + 1
        new_area += (new_area >= UNUSED_AREA).cast("long")
        new_group = F.floor(new / SERIALS) % GROUPS + 1
        return F.format_string("%03d-%02d-%04d", new_area, new_group, new % SERIALS + 1)

    valid = (
        area.between(1, AREAS + 1) & (area != UNUSED_AREA) & (group > 0) & (serial > 0)
    )
    return F.when(
        valid, let(cipher.number(index, AREAS * GROUPS, SERIALS, "ssn"), written)
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    def change(digits: Column) -> Column:
        dialled = F.when(value.startswith("+"), digits).otherwise("")
        code = F.regexp_extract(dialled, CALLING_CODE_PATTERN, 0)
        national = cipher.characters(F.substr(digits, F.length(code) + 1), "phone")
        return F.when(F.length(digits).between(8, 15), F.concat(code, national))

    return _transform_preserving_format(value, change)


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    octets = F.split(value, r"\.").cast("array<long>")
    address = F.aggregate(
        octets, F.lit(0).cast("long"), lambda high, low: high * 256 + low
    )
    return let(
        cipher.number(address, 1 << 16, 1 << 16, "ip"),
        lambda new: F.concat_ws(
            ".", *(F.shiftright(new, bits) % 256 for bits in (24, 16, 8, 0))
        ),
    )


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    iso = F.regexp_replace(value, r"^(\d\d)\.(\d\d)\.(\d{4})$", "$3-$2-$1")
    iso = F.regexp_replace(iso, r"^(\d\d)/(\d\d)/(\d{4})$", "$3-$1-$2")
    layout = F.when(value.contains("."), "$3.$2.$1").when(
        value.contains("/"), "$2/$3/$1"
    )

    def moved(day: Column) -> Column:
        index = cipher.number(F.datediff(day, F.lit(FIRST_DAY)), *DAY_FACTORS, "date")
        new = F.date_add(F.lit(FIRST_DAY), index.cast("int")).cast("string")
        written = F.regexp_replace(
            new, F.lit(r"(\d+)-(\d+)-(\d+)"), layout.otherwise("$0")
        )
        return F.when(day.isNotNull(), written)

    return let(iso.try_cast("date"), moved)


PII_TYPES = (
    PiiType(
        "email",
        r"(?<![.%+_-])[\p{L}\p{M}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymise_email,
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,6} [A-Z\d]{1,4})",
        _pseudonymise_iban,
    ),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType(
        "date",
        rf"{YEAR_PATTERN}-\d\d-\d\d|\d\d\.\d\d\.{YEAR_PATTERN}|\d\d/\d\d/{YEAR_PATTERN}",
        _pseudonymise_date,
    ),
    PiiType(
        "ip",
        rf"(?<!\d\.){OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}(?!\.\d)",
        _pseudonymise_ip_address,
    ),
    PiiType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
        _pseudonymise_phone,
    ),
)
# No value starts or ends in the middle of a run of letters and digits; a time may follow a date.
START_BOUNDARY_PATTERN = r"(?<![A-Za-z\d])"
PII_VALUE_PATTERN = (
    rf"(?:{'|'.join(kind.pattern for kind in PII_TYPES)})(?:(?![A-Za-z\d])|(?=T\d\d))"
)
# From the start of a candidate on, all that it or any candidate which overlaps it can reach.
CANDIDATE_SPAN_PATTERN = rf"{START_BOUNDARY_PATTERN}(?={PII_VALUE_PATTERN})(?:[\p{{L}}\p{{M}}\d._%+@()/-]++|(?<=[A-Z\d)]) (?=[A-Z\d(]))++"
REWRITE_SCHEMA = (
    "struct<text string, replaced array<struct<kind string, pseudonym string>>>"
)


def _rewrite_span(stretch: Column, replacement: Callable[[Column], Column]) -> Column:
    """A ``REWRITE`` of a stretch, from left to right.

    Every place where a value could start is tried unless a replaced value covers it, so a
    candidate that fails validation hides none that overlaps it.
    """
    padded = F.concat(F.lit(" "), stretch)
    values = F.regexp_extract_all(
        padded, F.lit(f"{START_BOUNDARY_PATTERN}(?=({PII_VALUE_PATTERN}))"), 1
    )
    gaps = F.slice(
        F.split(padded, f"{START_BOUNDARY_PATTERN}(?={PII_VALUE_PATTERN})"),
        1,
        F.size(values),
    )

    def state(at: Column, done: Column, text: Column, replaced: Column) -> Column:
        fields = f"at int, done int, so_far {REWRITE_SCHEMA}"
        return F.struct(at, done, F.struct(text, replaced)).cast(f"struct<{fields}>")

    def step(before: Column, candidate: Column) -> Column:
        at = before["at"] + F.length(candidate[0])
        done = before["done"]
        so_far = before["so_far"]

        def after(found: Column) -> Column:
            new = found["pseudonym"]
            # Only an address changes its length, and an IBAN may be shorter than its candidate.
            end = at + F.length(
                F.when(found["kind"] == "iban", new).otherwise(candidate[1])
            )
            text = F.concat(so_far["text"], F.substr(padded, done, at - done), new)
            taken = state(at, end, text, F.array_append(so_far["replaced"], found))
            return F.when(new.isNotNull(), taken).otherwise(before.withField("at", at))

        return let(F.when(at >= done, let(candidate[1], replacement)), after)

    def finish(last: Column) -> Column:
        rest = F.substr(padded, last["done"])
        return last["so_far"].withField("text", F.concat(last["so_far"]["text"], rest))

    candidates = F.zip_with(gaps, values, lambda gap, value: F.array(gap, value))
    return F.aggregate(
        candidates, state(F.lit(1), F.lit(2), F.lit(""), F.array()), step, finish
    )


def pseudonymise_text(text: Column, key: str, restore: bool = False) -> Column:
    """A struct of the new ``text`` and the kind and pseudonym of each value ``replaced`` in it.

    Candidates that fail validation, such as a wrong check digit or the 30th of February, are left
    alone, and of valid ones that overlap the first is taken. An email keeps its domain and a phone
    number its country code. A null text stays null, with nothing replaced. With ``restore``,
    pseudonyms are turned back into the original values, except where a pseudonym happens to form
    a valid value with the digits before it. A task needs about ten times its longest text's size.
    """
    cipher = FeistelCipher(key, inverse=restore)

    def replacement(value: Column) -> Column:
        def or_kind(otherwise: Column, kind: PiiType) -> Column:
            new = kind.pseudonym(value, cipher).alias("pseudonym")
            found = F.struct(F.lit(kind.name).alias("kind"), new)
            return F.when(value.rlike(f"^(?:{kind.pattern})$"), found).otherwise(
                otherwise
            )

        return reduce(or_kind, reversed(PII_TYPES), F.lit(None))

    def rewritten(stretches: Column) -> Column:
        def assemble(parts: Column) -> Column:
            new = F.when(
                F.size(parts) > 0,
                _interleave(F.split(text, CANDIDATE_SPAN_PATTERN), parts["text"]),
            )
            replaced = F.flatten(parts["replaced"])
            return F.struct(
                new.otherwise(text).alias("text"), replaced.alias("replaced")
            )

        return let(
            F.transform(stretches, lambda one: _rewrite_span(one, replacement)),
            assemble,
        )

    candidates = F.when(
        text.rlike(r"[\d@]"),
        F.regexp_extract_all(text, F.lit(CANDIDATE_SPAN_PATTERN), 0),
    )
    return let(candidates.otherwise(F.array().cast("array<string>")), rewritten)


def pseudonymise(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """``doc_id``, the new ``text`` and what was ``replaced``, per row, by ``pseudonymised``."""
    result = pseudonymise_text(F.col("text"), key, restore).alias("result")
    return docs.select("doc_id", result).select(
        "doc_id", "result.text", "result.replaced"
    )
