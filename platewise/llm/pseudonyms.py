"""Format-preserving, keyed pseudonymization of PII using only built-in Spark functions.

Each value is encoded as mixed-radix digits and passed through a Feistel network: Black and Rogaway,
"Ciphers with arbitrary finite domains" (2002). This permutes the valid values of a format, so equal
values get equal pseudonyms in every document, and different values never collide. No lookup table or
shuffle is required.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 10

# The supported range covers 17 * 4297 days and ends on 2099-12-31.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [month[:3] for month in MONTHS]

# The first format that yields a valid date is used, so 03/04/2020 is in March and 13/04/2020 in April.
DATE_FORMATS = (
    *(
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "MM/dd/yyyy",
        "dd/MM/yyyy",
        "dd.MM.yyyy",
        "dd-MM-yyyy",
        "MM-dd-yyyy",
    ),
    *("M/d/yyyy", "d/M/yyyy", "d.M.yyyy"),
    *("MMMM d, yyyy", "d MMMM yyyy", "MMM d, yyyy", "d MMM yyyy"),
)

# Maps each date field to its regex and printf specifier. The printf arguments are year, month, day and month name.
DATE_FIELDS = {
    "yyyy": (r"\d{4}", "%1$d"),
    "M": (r"\d\d?", "%2$d"),
    "MM": (r"\d\d", "%2$02d"),
    "MMM": (f"(?:{'|'.join(SHORT_MONTHS)})", "%4$.3s"),
    "MMMM": (f"(?:{'|'.join(MONTHS)})", "%4$s"),
    "d": (r"\d\d?", "%3$d"),
    "dd": (r"\d\d", "%3$02d"),
}
_DATE_FIELD = re.compile("y+|M+|d+")

DIGITS = string.digits
SMALL = string.ascii_lowercase
CAPITALS = string.ascii_uppercase
ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# Maps (digits, radices) to permuted digits.
Permutation = Callable[[Column, Column], Column]


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``replaced``: each value's ``kind`` and ``pseudonym``, in text order.

    See ``PII_FORMATS`` for the supported formats. Numbers and dates that fail validation are left unchanged,
    and pseudonyms pass the same validation. Length is preserved, except for dates written with a month name
    or without leading zeros.

    Null and empty texts are returned unchanged, with no replacements. Rows are processed independently, so
    duplicate rows and null ids pass through. All other columns are preserved, except that an existing
    ``replaced`` column is overwritten.

    Anyone with access to ``secret`` or the query plan can reverse the pseudonyms.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = (
        _START_BOUNDARY + "(?:" + "|".join(fmt.pattern for fmt in PII_FORMATS) + ")"
    )
    text = F.col("text").cast("string")

    def pseudonymize_match(value: Column) -> Column:
        def add_format_branch(fallback: Column, fmt: PiiFormat) -> Column:
            pseudonym = fmt.replace(
                value,
                lambda digits, radices: feistel_permute(
                    digits, radices, f"{key}:{fmt.kind}"
                ),
            )
            result = F.struct(
                F.lit(fmt.kind).alias("kind"),
                value.alias("value"),
                pseudonym.alias("pseudonym"),
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), result).otherwise(
                fallback
            )

        return reduce(add_format_branch, reversed(PII_FORMATS), F.lit(None))

    # The explode stops Spark from re-evaluating the regex search for each derived column.
    matches = F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0),
        pseudonymize_match,
    )
    with_matches = docs.select(
        F.struct("*").alias("row"), text, F.explode(F.array(matches)).alias("found")
    )

    def append_replacement(fragment: Column, match: Column) -> Column:
        return F.concat(
            fragment, F.coalesce(match["pseudonym"], match["value"], F.lit(""))
        )

    rewritten = F.when(
        F.size("found") > 0,
        F.array_join(
            F.zip_with(F.split(text, pattern), "found", append_replacement), ""
        ),
    )
    valid_matches = F.filter("found", lambda match: match["pseudonym"].isNotNull())
    replacements = F.transform(valid_matches, lambda match: match.dropFields("value"))
    row = (
        F.col("row")
        .withField("text", rewritten.otherwise(text))
        .withField("replaced", replacements)
    )
    return with_matches.select(row.alias("row")).select("row.*")


def feistel_permute(digits: Column, radices: Column, key: str) -> Column:
    """Permute a digit array by alternately updating its odd and even positions with a keyed hash of the other half."""

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2)
        digest = F.sha2(
            F.concat_ws(
                ":",
                F.lit(key),
                round_num,
                radices.cast("string"),
                fixed_half.cast("string"),
            ),
            256,
        )

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            radix = F.get(radices, index)
            return F.when(
                index % 2 == round_num % 2,
                (digit + F.pmod(F.xxhash64(seed, index), radix)) % radix,
            )

        return _let(
            digest,
            lambda seed: F.transform(
                state, lambda digit, i: shift_digit(seed, digit, i).otherwise(digit)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)),
        digits.cast("array<long>"),
        apply_round,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.get(F.transform(F.array(value), body), 0)


def _split_characters(value: Column) -> Column:
    return F.split(value, "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permute_characters(value: Column, permute: Permutation, *alphabets: str) -> Column:
    """Replace each character with one from the same alphabet. Characters outside all alphabets are unchanged."""

    def get_alphabet(char: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.lit(alphabet).contains(char), alphabet)
                for alphabet in alphabets
            ),
            char,
        )

    def substitute(char_alphabets: Column) -> Column:
        digits = F.zip_with(
            _split_characters(value),
            char_alphabets,
            lambda char, alphabet: F.position(char, alphabet) - 1,
        )
        permuted = _let(
            F.transform(char_alphabets, F.length),
            lambda radices: permute(digits, radices),
        )
        chars = F.zip_with(
            char_alphabets,
            permuted,
            lambda alphabet, i: F.substring(alphabet, i.cast("int") + 1, F.lit(1)),
        )
        return F.array_join(chars, "")

    return _let(F.transform(_split_characters(value), get_alphabet), substitute)


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value``, in order, with those of the string ``digits``."""

    def replace_digit(new_digits: Column, char: Column, index: Column) -> Column:
        digit_pos = F.length(_extract_digits(F.left(value, index + 1)))
        return F.when(
            char.between("0", "9"), F.substring(new_digits, digit_pos, F.lit(1))
        ).otherwise(char)

    chars = _let(
        digits,
        lambda new: F.transform(
            _split_characters(value), lambda char, i: replace_digit(new, char, i)
        ),
    )
    return F.array_join(chars, "")


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(char: Column, index: Column) -> Column:
        product = char.cast("int") * (2 - index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    total = F.aggregate(
        F.transform(_split_characters(F.reverse(payload)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a card number, preserving the first (industry) digit and recomputing the Luhn check digit."""
    digits = _extract_digits(value)
    payload = F.left(digits, F.length(digits) - 1)
    permuted = F.concat(
        F.left(payload, F.lit(1)),
        _permute_characters(F.substr(payload, F.lit(2)), permute, DIGITS),
    )
    return F.when(
        _append_luhn_digit(payload) == digits,
        _replace_digits(value, _let(permuted, _append_luhn_digit)),
    )


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN, preserving the country code and all letters and recomputing the check digits."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        def update_mod97(acc: Column, char: Column) -> Column:
            return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

        remainder = F.aggregate(
            _split_characters(F.concat(F.replace(bban, F.lit(" ")), country)),
            F.lit(0),
            update_mod97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder * 100 % 97, bban)

    permuted = _replace_digits(
        account, _permute_characters(_extract_digits(account), permute, DIGITS)
    )
    return F.when(
        account.rlike(r"\d") & (build_iban(account) == value),
        _let(permuted, build_iban),
    )


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, preserving the digit after a plus sign.

    A North American number therefore maps to the same digits with or without its "+1".
    """
    prefix = F.regexp_extract(value, r"^\+\d", 0)
    national = F.substr(value, F.length(prefix) + 1)
    permuted = _replace_digits(
        national, _permute_characters(_extract_digits(national), permute, DIGITS)
    )
    return F.when(
        F.length(_extract_digits(value)).between(8, 15), F.concat(prefix, permuted)
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Map a valid SSN to a valid pseudonym: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (
        F.split_part(value, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3)
    )

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    permuted = permute(
        F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        F.lit([898, 99, 9999]),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        _let(permuted, format_ssn),
    )


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's width: 0 to 9, 10 to 99 or 100 to 255."""
    octets = F.split(value, r"\.").cast("array<int>")
    minimums = F.transform(
        octets, lambda octet: F.when(octet > 99, 100).when(octet > 9, 10).otherwise(0)
    )
    radices = F.transform(
        octets, lambda octet: F.when(octet > 99, 156).when(octet > 9, 90).otherwise(10)
    )
    permuted = _let(
        radices,
        lambda sizes: permute(
            F.zip_with(octets, minimums, lambda octet, low: octet - low), sizes
        ),
    )
    formatted = F.array_join(
        F.zip_with(permuted, minimums, lambda digit, low: (digit + low).cast("string")),
        ".",
    )
    return F.when(
        (F.array_max(octets) <= 255)
        & (F.array_join(octets.cast("array<string>"), ".") == value),
        formatted,
    )


def _build_date_regex(date_format: str) -> str:
    return _DATE_FIELD.sub(
        lambda field: DATE_FIELDS[field[0]][0], date_format.replace(".", r"\.")
    )


def _parse_date(value: Column, date_format: str) -> Column:
    """Parse ``value`` into a struct of its date (``day``) and the format's printf ``template``, or null on failure."""
    parts = F.split(value, r"\W+")
    fields = {
        field[0]: F.get(parts, index)
        for index, field in enumerate(_DATE_FIELD.findall(date_format))
    }
    month = (
        F.array_position(F.lit(SHORT_MONTHS), F.left(fields["M"], F.lit(3)))
        if "MMM" in date_format
        else fields["M"]
    )
    day = F.concat_ws("-", fields["y"], month, fields["d"]).try_cast("date")
    template = F.lit(
        _DATE_FIELD.sub(lambda field: DATE_FIELDS[field[0]][1], date_format)
    )
    is_valid = value.rlike(f"^{_build_date_regex(date_format)}$") & day.isNotNull()
    return F.when(is_valid, F.struct(day.alias("day"), template.alias("template")))


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a date within the years 1900 to 2099. The mapping is the same for every date format."""
    high_radix, low_radix = DAY_RADICES

    def permute_date(parsed: Column) -> Column:
        def format_date(day: Column) -> Column:
            month_name = F.element_at(F.lit(MONTHS), F.month(day))
            return F.printf(
                parsed["template"], F.year(day), F.month(day), F.day(day), month_name
            )

        day_offset = F.date_diff(parsed["day"], F.lit(FIRST_DAY))
        permuted = permute(
            F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
            F.lit([high_radix, low_radix]),
        )
        day = _let(
            permuted,
            lambda digits: F.date_add(
                F.lit(FIRST_DAY), (digits[0] * low_radix + digits[1]).cast("int")
            ),
        )
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1), _let(day, format_date)
        )

    return _let(
        F.coalesce(*(_parse_date(value, date_format) for date_format in DATE_FORMATS)),
        permute_date,
    )


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an email address, preserving punctuation, case and the top-level domain."""
    tld = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(
        _permute_characters(
            prefix,
            permute,
            DIGITS,
            SMALL,
            CAPITALS,
            ACCENTED_LETTERS,
            ACCENTED_LETTERS.upper(),
        ),
        tld,
    )


def _pseudonymize_access_key(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an access key, preserving the four-letter key type prefix."""
    return F.concat(
        F.left(value, F.lit(4)),
        _permute_characters(F.substr(value, F.lit(5)), permute, DIGITS + CAPITALS),
    )


def _pseudonymize_hex_token(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a hex token, preserving case. Uppercase and lowercase forms map to the same digits."""
    permuted = _permute_characters(F.lower(value), permute, "0123456789abcdef")
    return _let(
        permuted,
        lambda token: F.when(value.rlike("[A-F]"), F.upper(token)).otherwise(token),
    )


class PiiFormat(NamedTuple):
    """A detectable PII type. ``replace`` returns the pseudonym for a ``pattern`` match, or null if it is invalid."""

    kind: str
    pattern: str
    replace: Callable[[Column, Permutation], Column]


# Latin letters, with and without accents.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ž"

# Values start at a word boundary, and all but access keys have a digit or "@" nearby. This rejects most text early.
_START_BOUNDARY = rf"(?<![A-Za-z0-9])(?=[{_LETTERS}._%+(-]{{0,64}}+(?: ?\d|@)|A[KS]IA)"
_END_BOUNDARY = r"(?![A-Za-z0-9])"
_EMAIL_PATTERN = rf"[{_LETTERS}\d][{_LETTERS}\w.%+-]{{0,63}}+@(?:[{_LETTERS}\d-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"

# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _pseudonymize_email),
    PiiFormat(
        "access_key", rf"A[KS]IA[0-9A-Z]{{16}}{_END_BOUNDARY}", _pseudonymize_access_key
    ),
    PiiFormat(
        "hex_token",
        rf"(?:[0-9a-f]{{32,64}}|[0-9A-F]{{32,64}}){_END_BOUNDARY}",
        _pseudonymize_hex_token,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){1,6}(?: \d{1,3})?)"
        + _END_BOUNDARY,
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}){_END_BOUNDARY}",
        _pseudonymize_card,
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.)\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\.\d){_END_BOUNDARY}",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "date",
        rf"(?:{'|'.join(map(_build_date_regex, DATE_FORMATS))})(?!\d)",
        _pseudonymize_date,
    ),
    PiiFormat(
        "social_security_number",
        rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}",
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "phone",
        rf"(?:(?:\+1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}|\+[1-9](?:[ -]?\d){{7,14}}){_END_BOUNDARY}",
        _pseudonymize_phone,
    ),
)
