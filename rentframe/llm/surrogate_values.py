"""Column expressions that generate surrogate values with the same kind, gender, script and format as the original.

An ``entity`` is a value normalized to remove the formatting that varies between its mentions. Its surrogate is
generated in that normalized form, then formatted to match each mention.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from rentframe.llm.personal_data import GIVEN_NAMES, HAN_SURNAMES, HANGUL_SURNAMES

# From this attempt on, each retry adds one character, so the search terminates even if a format has no unused values.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12

# Each pattern maps to the alphabet that replacement characters are drawn from. Unmatched characters are left unchanged.
_DIGITS = {"[0-9]": "0123456789"}
_HEX_DIGITS = {**_DIGITS, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
_SECRET_CHARS = {
    **_HEX_DIGITS,
    "[g-z]": "ghijklmnopqrstuvwxyz",
    "[G-Z]": "GHIJKLMNOPQRSTUVWXYZ",
}
_LETTERS = {
    **_DIGITS,
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArmenian}": "աբգդեզիլկմնոսվտր",
    f"[{HAN_SURNAMES}]": HAN_SURNAMES,
    r"\p{IsHan}": "安本川春村东光海和华佳江金井明宁平青秋山石松田文西小新阳一雨原中",
    f"[{HANGUL_SURNAMES}]": HANGUL_SURNAMES,
    r"\p{IsHangul}": "경도민서선성수승연영우원유은재주준지진하현희",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Surname suffixes that indicate gender.
_GENDERED_ENDING = (
    "(?<=..)(?:[ое]ва?|ина?|ский|ская|[οό]ς|ο[υύ]|[ηή]ς?|[αά]ς|[oe]va?|ová|sk[ia])$"
)
# The (female, male) suffixes for generated given names, by script.
_GIVEN_NAME_SUFFIXES = {
    "Latin": ("na", "us"),
    "Cyrillic": ("на", "ан"),
    "Greek": ("να", "ος"),
    "Han": ("娜", "伟"),
}
_TLD_PATTERN = r"\.[^.]+$"

_NUMERIC_KINDS = ("phone", "card", "national_id", "iban")
_SEPARATOR = "[^0-9A-Z]"


def normalize_entity(kind: Column, value: Column) -> Column:
    """Normalize a mention to its entity: strip separators from numbers, keep secrets as is, and lowercase the rest."""
    return (
        when(kind.isin(*_NUMERIC_KINDS), regexp_replace(value, _SEPARATOR, ""))
        .when(kind == "secret", value)
        .otherwise(lower(value))
    )


def derive_seed(key: str, kind: Column, entity: Column, attempt: int) -> Column:
    """Derive the keyed hash that seeds one attempt at generating an entity's surrogate."""
    inner_key, outer_key = (
        hmac.new(key.encode(), label, "sha256").hexdigest()
        for label in (b"inner", b"outer")
    )
    message = concat_ws(":", lit(inner_key), lit(attempt), kind, entity)
    return sha2(concat(lit(outer_key), sha2(message, 256)), 256)


def generate_surrogate(
    key: str, kind: Column, entity: Column, gender: Column, seed: Column, attempt: int
) -> Column:
    """Generate a candidate surrogate. ``gender`` is null unless the entity is a given name not in ``GIVEN_NAMES``."""
    template = concat(
        repeat(
            left(entity, lit(1)), max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)
        ),
        entity,
    )
    scrambled_name = _scramble_keeping_suffix(template, _GENDERED_ENDING, seed)
    return (
        when(
            kind == "given_name",
            coalesce(_build_given_name_permutation(key)[entity], scrambled_name),
        )
        .when(
            kind == "name",
            coalesce(_generate_given_name(template, gender, seed), scrambled_name),
        )
        .when(
            kind == "email",
            (
                _scramble_keeping_suffix(template, _TLD_PATTERN, seed)
                if attempt
                else _generate_email(key, entity)
            ),
        )
        .when(kind == "ipv4", _generate_ipv4_address(template, seed))
        .when(kind == "card", _generate_card_number(template, seed))
        .when(kind == "iban", _generate_iban(template, seed))
        .otherwise(_scramble(template, _SECRET_CHARS, seed))
    )


def match_mention_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply a mention's separators and capitalization to a surrogate."""
    chars = split(surrogate, "")
    separated = zip_with(
        split(value, "[0-9A-Z]"),
        chars,
        lambda separator, char: concat_ws("", separator, char),
    )
    cased = zip_with(
        split(value, ""),
        chars,
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return (
        when(kind.isin(*_NUMERIC_KINDS), array_join(separated, ""))
        .when((kind == "secret") | (value == lower(value)), surrogate)
        .when(value == upper(value), upper(surrogate))
        .otherwise(array_join(cased, ""))
    )


def _build_given_name_permutation(key: str) -> Column:
    """Build a map with a keyed cyclic permutation of each given-name list, so no two names share a surrogate."""
    entries = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        entries += [
            f"{cycle[position - 1]}:{name}" for position, name in enumerate(cycle)
        ]
    return str_to_map(lit(",".join(entries)))


def _generate_given_name(name: Column, gender: Column, seed: Column) -> Column:
    """Generate a given name with a gendered suffix, or null if the gender is unknown."""
    cases = (
        when(
            name.rlike(rf"^\p{{Is{script}}}"),
            when(gender == "female", female).when(gender == "male", male),
        )
        for script, (female, male) in _GIVEN_NAME_SUFFIXES.items()
    )
    suffix = coalesce(*cases)
    return concat(
        _scramble(left(name, greatest(length(name) - 2, lit(2))), _LETTERS, seed),
        suffix,
    )


def _generate_email(key: str, email: Column) -> Column:
    """Generate an email address by replacing each word with its first-attempt name surrogate.

    This keeps the address consistent with its owner's surrogate name and with other addresses on the same domain.
    """

    def replace_word(word: Column, seed: Column) -> Column:
        return coalesce(
            _build_given_name_permutation(key)[word],
            _scramble_keeping_suffix(word, _GENDERED_ENDING, seed),
        )

    words = regexp_extract_all(
        regexp_replace(email, _TLD_PATTERN, ""), lit(r"\p{L}+|\d+|."), 0
    )
    seeds = transform(words, lambda word: derive_seed(key, lit("name"), word, 0))
    return concat(
        array_join(zip_with(words, seeds, replace_word), ""),
        regexp_extract(email, _TLD_PATTERN, 0),
    )


def _seeded_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices)


def _scramble(value: Column, alphabets: dict[str, str], seed: Column) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            return substring(
                lit(alphabet), _seeded_index(seed, position, lit(len(alphabet))) + 1, 1
            )

        cases = (
            when(char.rlike(pattern), sample_char(alphabet))
            for pattern, alphabet in alphabets.items()
        )
        return coalesce(*cases, char)

    return array_join(transform(split(value, ""), replace_char), "")


def _scramble_keeping_suffix(
    value: Column, suffix_pattern: str, seed: Column
) -> Column:
    return concat(
        _scramble(regexp_replace(value, suffix_pattern, ""), _LETTERS, seed),
        regexp_extract(value, suffix_pattern, 0),
    )


def _generate_ipv4_address(address: Column, seed: Column) -> Column:
    """Generate an IPv4 address whose octets are below 256 and have as many digits as the originals."""

    def replace_octet(octet: Column, position: Column) -> Column:
        min_value = F.pow(lit(10), length(octet) - 1).cast("long")
        return min_value + _seeded_index(
            seed, position, when(length(octet) == 3, 156).otherwise(9 * min_value)
        )

    return array_join(
        transform(split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit and Luhn checksum, so it is valid if the original was."""
    payload = concat(
        left(number, lit(1)),
        _scramble(number.substr(lit(2), length(number) - 2), _DIGITS, seed),
    )
    return concat(
        payload,
        pmod(_luhn_sum(number) - _luhn_sum(concat(payload, lit("0"))), lit(10)).cast(
            "string"
        ),
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(number), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid ISO 13616 check digits."""

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country = left(iban, lit(2))
    account = _scramble(substr(iban, lit(5)), _SECRET_CHARS, seed)
    check_digits = 98 - aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)
