"""PII kind definitions: candidate patterns, validators, gazetteers and context keywords.

Patterns are Java regular expressions. Their possessive quantifiers and lookbehinds do not change
what matches; they keep matching linear in time and avoid stack overflows on very long inputs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    translate,
    when,
)

# Gazetteers: common given names, family names, mail providers, street types and IBAN countries.
_GIVEN_NAMES = """
    ahmed alice ana andrea anna anne antonio barbara bob carlos carmen charles chris claire daniel
    david elena elizabeth emily emma fatima george hans james jane jean jennifer john jose joseph
    juan julia karen klaus laura linda lisa luis manuel maria marie mark mary michael michel
    mohammed olivia patricia paul peter pierre richard robert sarah sophie susan thomas wei william
"""
_FAMILY_NAMES = """
    anderson becker bernard brown chen clark davis doe dubois dupont fernandez fischer garcia
    gonzalez harris hernandez jackson johnson jones khan kim lee lopez martin martinez meyer miller
    moore moreau müller nguyen patel perez rodriguez rossi sanchez schmidt schneider singh smith
    taylor thompson walker wang weber white williams wilson zhang
"""
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
_STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd square street st way"
)
_IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se"
# Issuer prefixes of the major card networks, and prefixes of common access keys.
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65"
_KEY_PREFIXES = "akia|ghp_|glpat-|sk[-_]|xox[abp]-"
# Titles and salutations that precede a name.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Dear Contact Patient Herr Frau Monsieur Madame Señor Señora"
)

_CARD_CUES = "card visa mastercard amex credit debit payment"
_MAIL_CUES = "email mail contact write reach"
_PHONE_CUES = "phone telephone tel mobile cell fax call dial reach"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_PART = r"\p{Lu}\p{Ll}++"
_SPELLED_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"


def any_of(words: str) -> str:
    """Build a regex alternation from whitespace-separated words."""
    return f"(?:{'|'.join(words.split())})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        name: Label assigned to spans of this kind.
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        needs: Prefilter character class that every match contains. Texts without it are skipped.
        is_well_formed: Optional strict validator for a candidate.
        known_start: Regex for known prefixes from a gazetteer.
        known_end: Regex for known suffixes from a gazetteer.
        cues: Context keywords that suggest this kind when found shortly before a candidate.
        is_base: If true, accept all and only well-formed candidates, regardless of other votes.
    """

    name: str
    pattern: str
    needs: str | None = None
    is_well_formed: Callable[[Column], Column] | None = None
    known_start: str | None = None
    known_end: str | None = None
    cues: str = ""
    is_base: bool = False


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _is_card_number(text: Column) -> Column:
    """Check that the text has 12 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(
        reverse(regexp_extract_all(text, lit("[0-9]"), 0)), apply_luhn_weight
    )
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(text)).between(12, 19), passes_luhn).otherwise(
        False
    )


def _is_iban(text: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""

    def step(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(text, lit(5)), left(text, lit(4)))
    return aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), step) == 1


PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_well_formed=lambda text: lit(True),
        known_start=any_of(_GIVEN_NAMES),
        known_end=rf"@{any_of(_MAIL_PROVIDERS)}\.[a-z.]+",
        cues=_MAIL_CUES,
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="[0-9]",
        is_well_formed=lambda text: text.rlike(rf"\A(?>{_OCTET}\.){{3}}{_OCTET}\z"),
        cues="ip address host server client login",
        is_base=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        needs="[0-9]",
        is_well_formed=_is_card_number,
        known_start=_CARD_ISSUERS,
        cues=_CARD_CUES,
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        is_well_formed=lambda text: length(_extract_digits(text)).between(9, 15),
        cues=_PHONE_CUES,
        is_base=True,
    ),
    # An email address obfuscated to evade scrapers: "ann [at] mail [dot] org".
    PiiKind(
        "mailbox",
        rf"(?i)(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:{_SPELLED_DOT}[\w-]++)++",
        needs=r"[\[(]",
        is_well_formed=lambda text: text.rlike(r"\W[A-Za-z]{2,7}\z"),
        known_start=any_of(_GIVEN_NAMES),
        known_end=rf"{any_of(_MAIL_PROVIDERS)}{_SPELLED_DOT}[a-z]+",
        cues=_MAIL_CUES,
    ),
    # A phone number without its country code.
    PiiKind(
        "telephone",
        r"(?<![\w.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        needs="[0-9]",
        is_well_formed=lambda text: length(_extract_digits(text)).between(10, 11),
        known_start=r"\(|0[1-9]",
        cues=_PHONE_CUES,
    ),
    # A card's primary account number, which may be embedded in a longer sequence of numbers.
    PiiKind(
        "pan",
        r"(?<!\w)[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?!\w)",
        needs="[0-9]",
        is_well_formed=_is_card_number,
        known_start=_CARD_ISSUERS,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]",
        is_well_formed=lambda text: ~text.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="ssn social security taxpayer",
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="[0-9]",
        is_well_formed=_is_iban,
        known_start=any_of(_IBAN_COUNTRIES),
        cues="iban account bank transfer konto compte cuenta",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        needs="[0-9]",
        is_well_formed=lambda text: regexp_count(text, lit("[A-Za-z][0-9]")) >= 3,
        known_start=_KEY_PREFIXES,
        cues="token key secret password bearer credential",
    ),
    PiiKind(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        needs="[0-9]",
        known_end=f" {any_of(_STREET_TYPES)}",
        cues="address live lives resides home ship deliver",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_of(_TITLES)} ){_NAME_PART}(?: {_NAME_PART}){{1,2}}",
        known_start=f"{any_of(_GIVEN_NAMES)} ",
        known_end=f" {any_of(_FAMILY_NAMES)}",
        cues=f"{_TITLES} name named signed regards",
    ),
)
