"""PII formats for pseudonymisation: how each type is detected, validated and encoded as a mixed-radix number.

A format parses a value into symbols, each with its own radix. Any other array of symbols within those radices
can be written back as a valid value of the same type, length and layout.
"""

import re
import string
import unicodedata
from abc import ABC, abstractmethod
from calendar import monthrange
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    decode,
    element_at,
    expr,
    floor,
    format_string,
    get,
    greatest,
    instr,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from gaugebook.functions.evaluation import let


class ParsedValue(NamedTuple):
    """A parsed PII value. The ``tweak`` holds the preserved part of the value and selects the permutation."""

    is_valid: Column
    tweak: Column
    symbols: Column
    radices: Column


class PiiFormat(ABC):
    kind: str
    pattern: str

    @abstractmethod
    def read(self, value: Column) -> ParsedValue:
        """Parse a value that matches ``pattern``."""

    @abstractmethod
    def write(self, value: Column, symbols: Column) -> Column:
        """Return the value with its symbols replaced by ``symbols``."""


def _standalone_number_pattern(number_pattern: str, neighbour: str = "(?!)") -> str:
    """Build a regex for a number that is not part of a longer word or number. A time of day may follow it.

    Args:
        neighbour: Pattern for text that may still be joined to the number by a hyphen, on either side.
    """
    lookbehind = rf"(?:(?<!\d[.-])|(?<={neighbour}-))"
    lookahead = rf"(?=T\d|-{neighbour}|(?!\w|[.-]\d))"
    return rf"(?=[\d(+])(?<!\w){lookbehind}(?:{number_pattern}){lookahead}"


def _lower_case_letters(first: str, last: str) -> str:
    """Return the lower-case letters in the inclusive range that have a one-to-one upper-case mapping."""
    letters = map(chr, range(ord(first), ord(last) + 1))
    return "".join(
        letter
        for letter in letters
        if letter != letter.upper() and letter.upper().lower() == letter
    )


def _caseless_letter_ranges() -> list[tuple[int, int]]:
    """Return the first code point and length of each range of caseless letters, such as Arabic, Hebrew or Chinese.

    The Unicode version is pinned to keep pseudonyms stable across Python versions.
    """
    runs = groupby(
        range(0x590, 0xD800),
        lambda code: unicodedata.ucd_3_2_0.category(chr(code)) == "Lo",
    )
    return [
        (run[0], len(run))
        for run in (list(codes) for is_letter, codes in runs if is_letter)
        if len(run) >= 4
    ]


class EmailAddress(PiiFormat):
    """Email addresses. Digits and letters in the local part are replaced within their alphabet or script.

    Case and all other characters are preserved.
    """

    kind = "email"
    mailbox = r"[\w\p{L}\p{M}.%+-]"
    pattern = (
        rf"(?<!{mailbox}){mailbox}{{1,64}}+@"
        + r"[\w\p{L}-]{1,63}(?:\.[\w\p{L}-]{1,63}){0,15}\.\p{L}{2,63}"
    )
    # Digits; basic, accented, extended and Vietnamese Latin; Greek; Cyrillic; and Armenian.
    alphabets = (
        string.digits,
        *(
            _lower_case_letters(*bounds)
            for bounds in ("az", "àþ", "āž", "ạỹ", "άώ", "аџ", "աֆ")
        ),
    )
    runs = _caseless_letter_ranges()

    def read(self, value: Column) -> ParsedValue:
        def encode_char(char: Column) -> Column:
            def encode_in_alphabet(alphabet: Column) -> Column:
                return when(
                    alphabet.isNotNull(),
                    array(instr(alphabet, char) - 1, F.length(alphabet)),
                )

            def encode_in_range(code_range: Column) -> Column:
                return when(
                    code_range.isNotNull(),
                    array(F.ascii(char) - code_range[0], code_range[1]),
                )

            return coalesce(
                let(self._alphabet(char), encode_in_alphabet),
                let(self._run(char), encode_in_range),
                lit([0, 1]),
            )

        encoded_chars = transform(
            transform(self._mailbox(value), self._folded), encode_char
        )
        symbols, radices = (
            transform(encoded_chars, lambda pair: pair[i]) for i in range(2)
        )
        return ParsedValue(
            lit(True), lower(substring_index(value, "@", -1)), symbols, radices
        )

    def write(self, value: Column, symbols: Column) -> Column:
        def replace_char(char: Column, symbol: Column) -> Column:
            def replace_preserving_case(lower_char: Column) -> Column:
                new_char = substring(
                    self._alphabet(lower_char), symbol.cast("int") + 1, 1
                )
                return when(char == lower_char, new_char).otherwise(upper(new_char))

            caseless_char = decode(
                unhex(lpad(F.hex(self._run(char)[0] + symbol), 4, "0")), "UTF-16BE"
            )
            return coalesce(
                let(self._folded(char), replace_preserving_case), caseless_char, char
            )

        local_part = array_join(
            zip_with(self._mailbox(value), symbols, replace_char), ""
        )
        return concat_ws("@", local_part, substring_index(value, "@", -1))

    def _mailbox(self, value: Column) -> Column:
        return split(substring_index(value, "@", 1), "")

    def _folded(self, char: Column) -> Column:
        return translate(char, "".join(self.alphabets).upper(), "".join(self.alphabets))

    def _alphabet(self, char: Column) -> Column:
        return get(
            F.filter(
                lit(list(self.alphabets)), lambda alphabet: alphabet.contains(char)
            ),
            0,
        )

    def _run(self, char: Column) -> Column:
        runs = expr(f"array({', '.join(f'array{run}' for run in self.runs)})")
        return get(
            F.filter(runs, lambda run: (F.ascii(char) - run[0]).between(0, run[1] - 1)),
            0,
        )


class PhoneNumber(PiiFormat):
    """North American numbers, pseudonymised consistently with or without +1, and other numbers with a + prefix.

    The leading 1, or otherwise the first two digits, are preserved. An international match ends at the first digit
    group that makes it long enough, so a trailing number is left unchanged and does not affect the pseudonym.
    """

    kind = "phone"
    north_american = r"\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-]|[2-9]\d\d [2-9]\d\d "
    digit = r"(?:[ ()-]{0,2}\d)"
    # Numbers have 11+ digits with the country code, except in Denmark, Norway, Singapore and some small countries.
    international = (
        rf"(?:45|47|65){digit}{{8}}|[1-9]{digit}{{10,14}}?|[1-9]{digit}{{7,9}}"
    )
    pattern = _standalone_number_pattern(
        rf"(?:\+?1[ .-]?)?(?:{north_american})\d{{4}}|\+(?:{international})"
    )

    def read(self, value: Column) -> ParsedValue:
        ranges = self._ranges(value)
        symbols = zip_with(
            self._own(value),
            ranges["least"],
            lambda digit, min_digit: digit - min_digit,
        )
        return ParsedValue(
            lit(True), lpad(self._country(value), 2, "1"), symbols, ranges["radix"]
        )

    def write(self, value: Column, symbols: Column) -> Column:
        digits = zip_with(
            symbols,
            self._ranges(value)["least"],
            lambda symbol, min_digit: symbol + min_digit,
        )
        return _replace_digits(
            value, concat(self._country(value), _join_numbers(digits))
        )

    def _country(self, value: Column) -> Column:
        return regexp_extract(
            regexp_replace(value, r"[^\d+]", ""), r"^\+?(1(?=\d{10}$)|(?<=\+)\d\d)", 1
        )

    def _own(self, value: Column) -> Column:
        return F.slice(
            _extract_digits(value), F.length(self._country(value)) + 1, F.length(value)
        )

    def _ranges(self, value: Column) -> Column:
        """Return each digit's minimum and radix. A valid leading digit of an area code or exchange stays in 2-9."""

        def build_ranges(is_north_american: Column) -> Column:
            def get_digit_range(digit: Column, index: Column) -> Column:
                is_leading_digit = is_north_american & index.isin(0, 3)
                radix = when(~is_leading_digit, 10).when(digit >= 2, 8).otherwise(2)
                return struct(
                    when(radix == 8, 2).otherwise(0).alias("least"),
                    radix.alias("radix"),
                )

            return transform(self._own(value), get_digit_range)

        return let(F.length(self._country(value)) < 2, build_ranges)


class PaymentCard(PiiFormat):
    """Card numbers of 13 to 19 digits that pass the Luhn check. The two-digit network prefix is preserved.

    In a longer sequence of four-digit groups, the first four groups that form a valid card are used. Each block of
    four digits, counted from the right, keeps its contribution to the Luhn sum, so the pseudonym is valid and is
    detected at the same position.
    """

    kind = "card"
    network = "2[2-7]|[3-6]"
    layouts = (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?: \d{4}){0,3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    )
    pattern = _standalone_number_pattern(
        f"(?={network})(?:{layouts})", neighbour=r"\d\d/\d\d"
    )

    def read(self, value: Column) -> ParsedValue:
        card = self._card(value)["text"]
        symbols = let(
            reverse(_extract_digits(card)),
            lambda digits: F.filter(digits, lambda _, i: self._is_free(digits, i)),
        )
        sums = let(
            reverse(_extract_digits(card)),
            lambda digits: _join_numbers(self._group_sums(digits)),
        )
        return ParsedValue(
            card.isNotNull(),
            concat(substring(card, 1, 2), sums),
            symbols,
            _decimal_radices(symbols),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        def rewrite_digits(original: Column) -> Column:
            def substitute_digit(digit: Column, i: Column) -> Column:
                return when(
                    self._is_free(original, i), get(symbols, i - 1 - shiftright(i, 2))
                ).otherwise(digit)

            def restore_checksums(updated: Column) -> Column:
                def adjust_check_digit(digit: Column, i: Column) -> Column:
                    old_sum, new_sum = (
                        get(self._group_sums(digits), shiftright(i, 2))
                        for digits in (original, updated)
                    )
                    return when(
                        i % 4 == 0, pmod(digit + old_sum - new_sum, lit(10))
                    ).otherwise(digit)

                return transform(updated, adjust_check_digit)

            return _join_numbers(
                reverse(let(transform(original, substitute_digit), restore_checksums))
            )

        def replace_card(card: Column) -> Column:
            digits = let(reverse(_extract_digits(card["text"])), rewrite_digits)
            return overlay(value, _replace_digits(card["text"], digits), card["at"])

        return let(self._card(value), replace_card)

    def _card(self, value: Column) -> Column:
        """Return the first valid card number (``text``) and its position (``at``), or null if there is none."""

        def extract_candidate(start: Column) -> Column:
            return struct(
                start.alias("at"), substr(value, start, lit(19)).alias("text")
            )

        def is_valid_card(candidate: Column) -> Column:
            sums = let(reverse(_extract_digits(candidate["text"])), self._group_sums)
            return candidate["text"].rlike(f"^(?:{self.network})") & (
                _total(sums) % 10 == 0
            )

        starts = sequence(lit(1), greatest(F.length(value) - 18, lit(1)), lit(5))
        return get(F.filter(transform(starts, extract_candidate), is_valid_card), 0)

    def _is_free(self, reversed_digits: Column, index: Column) -> Column:
        return (index % 4 > 0) & (index < size(reversed_digits) - 2)

    def _group_sums(self, reversed_digits: Column) -> Column:
        def to_luhn_term(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        starts = sequence(lit(1), size(reversed_digits), lit(4))
        return transform(
            starts,
            lambda start: _total(
                transform(F.slice(reversed_digits, start, 4), to_luhn_term)
            )
            % 10,
        )


class BankAccount(PiiFormat):
    """IBANs that pass the mod-97 check. The country code and all other letters are preserved."""

    kind = "iban"
    # Country codes by IBAN length (ISO 13616).
    countries = {
        15: "NO",
        16: "BE",
        18: "DK|FI|FO|GL|NL",
        19: "MK|SI",
        20: "AT|BA|EE|KZ|LT|LU|XK",
        21: "CH|HR|LI|LV",
        22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
        23: "AE|GI|IL|IQ",
        24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
        25: "PT",
        26: "IS|TR",
        27: "FR|GR|IT|MC|MR|SM",
        28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
        29: "BR|EG|PS|QA|UA",
        30: "JO|KW|MU",
        31: "MT",
    }
    layouts = "|".join(
        rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, codes in countries.items()
    )
    pattern = rf"(?=[A-Z][A-Z](?!00|01|99)\d)(?<!\w)(?:{layouts})(?!\w)"

    def read(self, value: Column) -> ParsedValue:
        account_digits = _extract_digits(substr(value, lit(5)))
        masked_iban = regexp_replace(replace(value, lit(" ")), r"\d", "0")
        return ParsedValue(
            self._remainder(value) == 1,
            masked_iban,
            account_digits,
            _decimal_radices(account_digits),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        def set_check_digits(iban: Column) -> Column:
            return overlay(iban, format_string("%02d", 98 - self._remainder(iban)), 3)

        return let(
            _replace_digits(value, concat(lit("00"), _join_numbers(symbols))),
            set_check_digits,
        )

    def _remainder(self, value: Column) -> Column:
        """Compute the IBAN modulo 97 after moving its first four characters to the end and mapping A-Z to 10-35."""

        def update_remainder(acc: Column, number: Column) -> Column:
            return (acc * when(number < 10, 10).otherwise(100) + number) % 97

        chars = regexp_extract_all(
            regexp_replace(value, "^(....)(.*)", "$2$1"), lit(r"\w"), 0
        )
        numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        return aggregate(numbers, lit(0), update_remainder)


class SocialSecurityNumber(PiiFormat):
    """Structurally valid US SSNs: no part is zero, and the area number is below 900 and not 666."""

    kind = "ssn"
    pattern = _standalone_number_pattern(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")

    def read(self, value: Column) -> ParsedValue:
        area, group, serial = (split(value, "-")[i].cast("long") for i in range(3))
        symbols = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)
        return ParsedValue(lit(True), lit(""), symbols, lit([898, 99, 9999]))

    def write(self, value: Column, symbols: Column) -> Column:
        area = symbols[0] + when(symbols[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class Ipv4Address(PiiFormat):
    """Dotted-decimal IPv4 addresses. The number of digits in each octet is preserved."""

    kind = "ipv4"
    pattern = _standalone_number_pattern(
        r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4)
    )

    def read(self, value: Column) -> ParsedValue:
        octets = split(value, r"\.")
        symbols = transform(
            octets, lambda octet: octet.cast("long") - self._least(octet)
        )
        radices = transform(
            octets, lambda octet: element_at(lit([10, 90, 156]), F.length(octet))
        )
        return ParsedValue(lit(True), lit(""), symbols, radices)

    def write(self, value: Column, symbols: Column) -> Column:
        octets = zip_with(
            split(value, r"\."),
            symbols,
            lambda octet, symbol: self._least(octet) + symbol,
        )
        return _join_numbers(octets, ".")

    def _least(self, octet: Column) -> Column:
        return element_at(lit([0, 10, 100]), F.length(octet))


@dataclass(frozen=True)
class CalendarDate(PiiFormat):
    """Valid dates from 1900-01-01 to 2100-01-01. A date has the same pseudonym in every layout.

    Attributes:
        layout: Date format made of ``yyyy``, ``MM`` and ``dd`` in any order, including separators.
    """

    layout: str

    kind = "date"
    first_day = date(1900, 1, 1)
    # Encode the 73,050 days in the range as two mixed-radix digits.
    radices = (150, 487)

    @property
    def pattern(self) -> str:
        date_pattern = re.sub("[yMd]", r"\\d", re.escape(self.layout))
        return _standalone_number_pattern(date_pattern, neighbour=date_pattern)

    def read(self, value: Column) -> ParsedValue:
        fields = (
            substring(value, self.layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        day_offset = datediff(
            concat_ws("-", *fields).try_cast("date"), lit(self.first_day)
        )
        high, low = self.radices
        symbols = array(floor(day_offset / low), day_offset % low)
        return ParsedValue(
            day_offset.between(0, high * low - 1), lit(""), symbols, lit([high, low])
        )

    def write(self, value: Column, symbols: Column) -> Column:
        new_date = date_add(
            lit(self.first_day), (symbols[0] * self.radices[1] + symbols[1]).cast("int")
        )
        replacement = (
            self.layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return regexp_replace(
            new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", replacement
        )


class DayFirstDate(PiiFormat):
    """``dd/MM/yyyy`` dates from 1900 to 2099 that cannot be parsed as month-first.

    To be reversible, their pseudonyms must also be unambiguously day-first, so they are consistent only within
    this layout.
    """

    kind = "date"
    pattern = CalendarDate("dd/MM/yyyy").pattern
    days = " ".join(
        f"{day}/{month:02}"
        for month in range(1, 13)
        for day in range(13, monthrange(1999, month)[1] + 1)
    )
    leap_day = "29/02"

    def read(self, value: Column) -> ParsedValue:
        days = split(lit(self.days), " ")
        years = substring(value, 7, 4).cast("long") - 1900
        index = array_position(days, substring(value, 1, 5)) - 1
        is_leap_day = value.startswith(self.leap_day)
        is_valid = years.between(0, 199) & when(
            is_leap_day, (years > 0) & (years % 4 == 0)
        ).otherwise(index >= 0)
        symbols = when(is_leap_day, array(floor(years / 4) - 1)).otherwise(
            array(years, index)
        )
        return ParsedValue(
            is_valid,
            lit(""),
            symbols,
            when(is_leap_day, lit([49])).otherwise(lit([200, 221])),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        leap_date = concat_ws("/", lit(self.leap_day), 1904 + 4 * symbols[0])
        day_month = get(split(lit(self.days), " "), get(symbols, 1).cast("int"))
        return when(value.startswith(self.leap_day), leap_date).otherwise(
            concat_ws("/", day_month, 1900 + symbols[0])
        )


# If two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    EmailAddress(),
    PhoneNumber(),
    PaymentCard(),
    BankAccount(),
    SocialSecurityNumber(),
    Ipv4Address(),
    CalendarDate("yyyy-MM-dd"),
    CalendarDate("dd.MM.yyyy"),
    CalendarDate("MM/dd/yyyy"),
    DayFirstDate(),
)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<long>")


def _decimal_radices(symbols: Column) -> Column:
    return array_repeat(lit(10), size(symbols))


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, number: acc + number)


def _join_numbers(numbers: Column, separator: str = "") -> Column:
    return array_join(numbers.cast("array<string>"), separator)


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    parts = zip_with(
        split(value, r"\d"),
        split(digits, ""),
        lambda prefix, digit: concat_ws("", prefix, digit),
    )
    return array_join(parts, "")
