"""PII format definitions: matching, validation, and conversion to and from symbol arrays."""

import string
from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll.llm.feistel import let


class PiiFormat(ABC):
    """A one-to-one mapping between the valid values of a layout and mixed-radix `symbols` bounded by `radices`."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def radices(self, value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.symbols(value)))

    @abstractmethod
    def symbols(self, value: Column) -> Column: ...

    @abstractmethod
    def write(self, value: Column, symbols: Column) -> Column:
        """Format `symbols` using the layout of `value`."""


def interleave(separators: Column, parts: Column) -> Column:
    """Concatenate `separators` and `parts` alternately, starting with a separator."""
    return F.array_join(
        F.zip_with(
            separators, parts, lambda separator, part: F.concat_ws("", separator, part)
        ),
        "",
    )


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, r"\d"), digits)


def _replace_numbers(value: Column, numbers: Column) -> Column:
    """Replace the digit groups in `value` with `numbers`, zero-padded to their original widths."""
    digit_groups = F.regexp_extract_all(value, F.lit(r"\d+"), 0)
    padded = F.zip_with(
        digit_groups,
        numbers,
        lambda old, new: F.lpad(new, F.greatest(F.length(old), F.length(new)), "0"),
    )
    return interleave(F.split(value, r"\d+"), padded)


def _get_lowercase_letters(first: str, last: str) -> str:
    """Return the lowercase letters from `first` to `last` that round-trip through a distinct uppercase form."""
    characters = map(chr, range(ord(first), ord(last) + 1))
    return "".join(
        char
        for char in characters
        if char.upper() != char and char.upper().lower() == char
    )


class Email(PiiFormat):
    """Maps digits and Latin, Greek and Cyrillic letters within their alphabets, preserving punctuation and the TLD."""

    kind = "email"
    pattern = r"[\p{LC}\p{N}][\p{LC}\p{N}._%+-]{0,63}+@(?:[\p{LC}\p{N}-]{1,63}+\.){1,8}\p{LC}{2,24}"

    _ALPHABETS = string.digits, *(
        _get_lowercase_letters(*bounds) for bounds in ("az", "àý", "āž", "άώ", "аџ")
    )

    def radices(self, value: Column) -> Column:
        return F.transform(
            self._characters(value), lambda char: F.length(self._alphabet(char))
        )

    def symbols(self, value: Column) -> Column:
        return F.transform(
            self._characters(value),
            lambda char: F.position(F.lower(char), self._alphabet(char)) - 1,
        )

    def write(self, value: Column, symbols: Column) -> Column:
        def replace_char(old: Column, symbol: Column) -> Column:
            new = F.substring(self._alphabet(old), symbol + 1, 1)
            return (
                F.when(symbol.isNull(), old)
                .when(old == F.lower(old), new)
                .otherwise(F.upper(new))
            )

        return F.array_join(F.zip_with(F.split(value, ""), symbols, replace_char), "")

    def _characters(self, value: Column) -> Column:
        return F.split(F.regexp_replace(value, r"[^.]+$", ""), "")

    def _alphabet(self, char: Column) -> Column:
        branches = (
            F.when(F.lit(alphabet).contains(F.lower(char)), alphabet)
            for alphabet in self._ALPHABETS
        )
        return F.coalesce(*branches, F.lower(char))


class PaymentCard(PiiFormat):
    """A Luhn-valid card number. Pseudonyms are also Luhn-valid and keep the first digit, which identifies the network."""

    kind = "card"
    pattern = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})|[7-9]\d{3}(?:\d{12}|(?:[ -]\d{4}){3})"

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_numbers(value)) % 10 == 0

    def symbols(self, value: Column) -> Column:
        return _extract_numbers(value, r"(?<=.)\d(?=.)")

    def write(self, value: Column, symbols: Column) -> Column:
        payload = F.concat(_extract_numbers(value, r"^\d"), symbols)
        return _replace_digits(
            value,
            F.array_append(
                payload, F.pmod(-self._luhn_sum(F.array_append(payload, 0)), 10)
            ),
        )

    def _luhn_sum(self, digits: Column) -> Column:
        def weight_digit(digit: Column, position: Column) -> Column:
            return (
                F.when(position % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return F.aggregate(
            F.transform(F.reverse(digits), weight_digit),
            F.lit(0),
            lambda acc, term: acc + term,
        )


# Countries whose IBAN ends in a full group of four, keyed by length, so a trailing uppercase word is not matched.
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
}


class BankAccount(PiiFormat):
    """An IBAN with a valid mod-97 checksum. Pseudonyms also pass the check and keep the original letters."""

    kind = "iban"

    _LAYOUTS = (
        *(
            rf"(?:{countries})\d\d(?: ?[A-Z\d]{{4}}){{{size // 4 - 1}}}"
            for size, countries in _IBAN_COUNTRIES.items()
        ),
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
    )
    pattern = rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_LAYOUTS)})"

    def is_valid(self, value: Column) -> Column:
        return self._remainder(value) == 1

    def symbols(self, value: Column) -> Column:
        return _extract_numbers(value, r"(?<=....)\d")

    def write(self, value: Column, symbols: Column) -> Column:
        def set_check_digits(iban: Column) -> Column:
            return F.overlay(iban, F.lpad(98 - self._remainder(iban), 2, "0"), 3)

        return let(
            _replace_digits(value, F.concat(F.lit([0, 0]), symbols)), set_check_digits
        )

    def _remainder(self, value: Column) -> Column:
        rotated = F.regexp_extract_all(
            F.regexp_replace(value, "^(....)(.*)", "$2$1"), F.lit(r"\w"), 0
        )
        return F.aggregate(
            rotated,
            F.lit(0),
            lambda acc, char: F.concat(acc, F.conv(char, 36, 10)).cast("int") % 97,
        )


class SocialSecurityNumber(PiiFormat):
    """A US SSN with an area number from 1 to 899 (excluding 666) and nonzero group and serial numbers."""

    kind = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def symbols(self, value: Column) -> Column:
        return F.transform(
            _extract_numbers(value, r"\d+"),
            lambda part, i: part - 1 - ((i == 0) & (part > 666)).cast("int"),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        parts = F.transform(
            symbols,
            lambda symbol, i: symbol + 1 + ((i == 0) & (symbol + 1 >= 666)).cast("int"),
        )
        return _replace_numbers(value, parts)


class Phone(PiiFormat):
    """A phone number. Pseudonyms keep the leading 1 (North American) or the first two digits (international)."""

    kind = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+[1-9](?:[ -]?\d){7,14}"

    def symbols(self, value: Column) -> Column:
        return _extract_numbers(
            F.regexp_replace(value, r"^(\+1|\+\d\D?\d|1(?=(\D*\d){10}))", "")
        )

    def write(self, value: Column, symbols: Column) -> Column:
        digits = _extract_numbers(value)
        return _replace_digits(
            value,
            F.concat(F.slice(digits, 1, F.size(digits) - F.size(symbols)), symbols),
        )


class IpAddress(PiiFormat):
    """An IPv4 address. Pseudonyms keep the number of digits in each octet."""

    kind = "ip"
    pattern = r"\d{1,3}(?:\.\d{1,3}){3}"

    def is_valid(self, value: Column) -> Column:
        return F.array_max(_extract_numbers(value, r"\d+")) <= 255

    def radices(self, value: Column) -> Column:
        return self._by_width(value, [10, 90, 156])

    def symbols(self, value: Column) -> Column:
        return F.zip_with(
            _extract_numbers(value, r"\d+"),
            self._by_width(value, [0, 10, 100]),
            lambda octet, offset: octet - offset,
        )

    def write(self, value: Column, symbols: Column) -> Column:
        octets = F.zip_with(
            symbols,
            self._by_width(value, [0, 10, 100]),
            lambda symbol, offset: symbol + offset,
        )
        return _replace_numbers(value, octets)

    def _by_width(self, value: Column, choices: list[int]) -> Column:
        return F.transform(
            _extract_numbers(value, r"\d+"),
            lambda octet: F.element_at(F.lit(choices), F.length(octet)),
        )


class CalendarDate(PiiFormat):
    """A date from 1900 to 2099 with fields in the given `order`. The pseudonym is the same date for every field order."""

    kind = "date"

    # The years 1900-2099 contain exactly 17 * 4297 days.
    _FIRST_DAY, _RADICES = date(1900, 1, 1), [17, 4297]

    def __init__(self, order: str):
        self.order = order
        self.pattern = "[-/.]".join(
            r"(?:19|20)\d\d" if part == "y" else r"\d\d?" for part in order
        )

    def is_valid(self, value: Column) -> Column:
        return self._day_number(value).isNotNull()

    def radices(self, value: Column) -> Column:
        return F.lit(self._RADICES)

    def symbols(self, value: Column) -> Column:
        radix = self._RADICES[1]
        return let(
            self._day_number(value),
            lambda day_offset: F.array(
                F.floor(day_offset / radix).cast("int"), day_offset % radix
            ),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        new_date = F.date_add(
            F.lit(self._FIRST_DAY), symbols[0] * self._RADICES[1] + symbols[1]
        )
        parts = {"y": F.year(new_date), "m": F.month(new_date), "d": F.day(new_date)}
        return _replace_numbers(value, F.array(*(parts[part] for part in self.order)))

    def _day_number(self, value: Column) -> Column:
        parts = F.split(value, r"\D")
        parsed_date = F.concat_ws(
            "-", *(parts[self.order.index(part)] for part in "ymd")
        ).try_cast("date")
        return F.datediff(parsed_date, F.lit(self._FIRST_DAY))


# Order matters: the first valid format is used, so ambiguous dates are parsed day-first.
PII_FORMATS = (
    Email(),
    PaymentCard(),
    BankAccount(),
    SocialSecurityNumber(),
    Phone(),
    IpAddress(),
    CalendarDate("ymd"),
    CalendarDate("dmy"),
    CalendarDate("mdy"),
)
