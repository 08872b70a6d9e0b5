"""Personal data (PII) patterns and the column expressions that detect them. Patterns use Java regex syntax."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# Common given names by script and gender. Each is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Hannah Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Olivia Patricia
        Priya Sabine Sarah Sofia Sophie Susan""",
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Bob Carlos Charles Daniel David George Hans Jacques James Javier John
        Jose Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed Pablo Paul Peter Philippe Pierre Rahul Richard
        Robert Stefan Steven Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Titles (before a name) and honorifics (after a name), keyed by the gender they indicate.
TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Mme|Mlle|Madame|Sra|Señora|[Гг]оспожа|[Κκ]υρία",
    "male": "Mr|Herr|Monsieur|Sr|Señor|[Гг]осподин|[Κκ]ύριος",
    "any": "Dr|Prof",
}
HONORIFICS = {"female": "女士|小姐", "male": "先生", "any": "さん|様|씨|님"}
# Surname particles. They don't identify anyone, so they are left unchanged.
PARTICLES = "al|bin|da|de|del|den|der|di|du|la|le|van|von|zu"
# The most common Chinese and Korean surnames, which come first in a full name.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"
HANGUL_SURNAMES = "김이박최정강조윤장임"

# Caseless scripts don't put spaces around numbers, so only cased letters and digits count as word characters.
_ALNUM_CHARS = r"\p{Ll}\p{Lu}0-9"
_START = f"(?<![{_ALNUM_CHARS}])"
_END = f"(?![{_ALNUM_CHARS}])"
_DOMAIN = rf"(?:[{_ALNUM_CHARS}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"


@dataclass(frozen=True)
class IdentifierKind:
    """An identifier type, with a regex for its ``value`` and one for a prefix (``lead``) that is left unchanged."""

    name: str
    value: str
    lead: str = ""


# If several kinds match at the same position, the first one listed takes precedence.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email", rf"[{_ALNUM_CHARS}][{_ALNUM_CHARS}._%+-]{{0,127}}+@{_DOMAIN}"
    ),
    IdentifierKind(
        "secret",
        r"(?=[\w/+-]{0,64}\d)[\w/+-]{8,}+",
        lead=r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']? {0,4}[:=] {0,4}["']?|Bearer """,
    ),
    IdentifierKind("secret", r"[A-Z0-9]{16}", lead="AKIA|ASIA"),
    IdentifierKind(
        "secret", r"(?=[\w-]{0,64}\d)[\w-]{20,}+", lead="gh[opsu]_|sk-|xox[abp]-"
    ),
    IdentifierKind(
        "iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    IdentifierKind("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    IdentifierKind(
        "hex_address",
        rf"(?:{_HEX}{{1,4}}+:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}",
    ),
    IdentifierKind(
        "hex_address",
        rf"(?=[a-fA-F]{{0,3}}\d){_HEX}{{4}}:(?:{_HEX}{{1,4}}:){{0,5}}(?::{_HEX}{{1,4}}){{1,6}}",
    ),
    IdentifierKind(
        "card", r"(?<!\d\.)(?:\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
    ),
    IdentifierKind("national_id", r"\d{3}-\d\d-\d{4}"),
    IdentifierKind(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\(\d{3}\) ?\d{3} ?\d{4}",
        lead=r"(?:\+\d{1,3}[ .-]?)?",
    ),
    IdentifierKind(
        "phone", r"\(?\d(?:\)?[ .-]?\d){6,12}", lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"
    ),
)

_TITLE = rf"(?:{'|'.join(TITLES.values())})\.? "
_HONORIFIC = f" ?(?:{'|'.join(HONORIFICS.values())})"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_NAME_PART = (
    rf"(?:\p{{Lu}}\. ){{0,3}}(?:(?:{PARTICLES}) ){{0,2}}(?!{_TITLE}){_NAME_WORD}{_END}"
)
_CASED_PERSON = rf"{_START}(?:(?:{_TITLE}){{1,3}}+|(?=\p{{L}}++ {_NAME_PART})(?=(?:{_GIVEN_NAME}) )){_NAME_PART}(?: {_NAME_PART}){{0,4}}"
_CASELESS_PERSON = (
    rf"(?:(?<!\p{{IsHan}})\p{{IsHan}}{{2,5}}(?={HONORIFICS['any']})|[{HAN_SURNAMES}]\p{{IsHan}}{{1,2}}"
    rf"|(?<!\p{{IsHangul}})[{HANGUL_SURNAMES}]\p{{IsHangul}}{{2}}){_HONORIFIC}"
)
_PERSON = rf"(?=[^a-z ])(?:{_CASED_PERSON}|(?=\p{{Lo}}){_CASELESS_PERSON})"
_ANY_NAME_WORD = rf"{_NAME_WORD}|\p{{Lo}}+"
_IDENTIFIERS = "|".join(f"(?:{kind.lead})(?:{kind.value})" for kind in IDENTIFIER_KINDS)
# No identifier starts with a plain word followed by another. Checking that first skips the patterns for most words.
_PLAIN_WORD = r"(?!Bearer )\p{Lu}?+\p{Ll}*+[.,]?+\s\p{L}"


def extract_person_names(text: Column) -> Column:
    """Extract the distinct full names from a text, including titles and honorifics.

    A name is a sequence of capitalized words, initials and particles that follows a title or starts with a known
    given name. Chinese, Japanese and Korean names are detected by the honorific that follows them.
    """
    return array_distinct(regexp_extract_all(text, lit(_PERSON), 0))


def build_name_pattern(person_names: Column) -> Column:
    """Build a regex alternation of the distinct words in ``person_names``, or an empty string if there are none."""
    words = flatten(transform(person_names, _split_name))
    return array_join(sort_array(array_distinct(words), asc=False), "|")


def extract_given_name(person: Column) -> Column:
    """Return the word of a full name that contains the given name, or null if there is only a surname."""
    words = _split_name(person)
    return when((size(words) > 1) | person.rlike(f"{_HONORIFIC}$"), get(words, 0))


def has_gendered_title(person: Column, gender: str) -> Column:
    """Return whether a full name has a title or honorific that indicates ``gender``."""
    return person.rlike(
        rf"^(?:{_TITLE})*(?:{TITLES[gender]})\.? |(?:{HONORIFICS[gender]})$"
    )


def classify_name_word(word: Column) -> Column:
    """Classify a word of a name as ``given_name`` if it is in ``GIVEN_NAMES``, otherwise as ``name``."""
    return when(word.rlike(f"^(?iu:{_GIVEN_NAME})$"), "given_name").otherwise("name")


def _split_name(person: Column) -> Column:
    return regexp_extract_all(
        regexp_replace(person, f"^(?:{_TITLE})+|{_HONORIFIC}$", ""),
        lit(_ANY_NAME_WORD),
        0,
    )


def build_mention_pattern(name_pattern: Column) -> Column:
    """Build a regex that matches any identifier, and any word in ``name_pattern`` even outside a full name."""
    cased = concat(lit(rf"|(?=\p{{Lu}}){_START}(?iu:"), name_pattern, lit(f"){_END}"))
    caseless = concat(lit(r"|(?=\p{Lo})(?:"), name_pattern, lit(")"))
    identifiers = lit(f"{_START}(?!{_PLAIN_WORD})(?:{_IDENTIFIERS}){_END}")
    return when(name_pattern != "", concat(identifiers, cased, caseless)).otherwise(
        identifiers
    )


def parse_mention(mention: Column) -> Column:
    """Parse a match of ``build_mention_pattern`` into a struct of ``kind``, ``lead`` and ``value``."""

    def build_struct(kind: Column, lead: Column, value: Column) -> Column:
        return struct(kind.alias("kind"), lead.alias("lead"), value.alias("value"))

    cases = []
    for kind in IDENTIFIER_KINDS:
        regex = f"^({kind.lead})({kind.value})$"
        parsed = build_struct(
            lit(kind.name),
            regexp_extract(mention, regex, 1),
            regexp_extract(mention, regex, 2),
        )
        cases.append(when(mention.rlike(regex), parsed))
    return coalesce(*cases, build_struct(classify_name_word(mention), lit(""), mention))
