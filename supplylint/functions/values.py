"""Column expressions that read typed values out of raw sheet text.

Every sheet cell is text as typed.  These helpers decide whether a cell is a number, an
amount, a whole number, a score, an email address or a company number, and parse it
into an exact decimal.  They are built only from native Spark SQL functions, so they
run inside whole-stage code generation and never raise in ANSI mode: anything that
fails to parse becomes NULL and is handled by the caller.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, optionally a point and more digits; nothing else.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# ASCII digits only.
WHOLE_PATTERN = r"^[0-9]+\z"
# Exact decimal type used for parsed numbers: 20 integer and 18 fractional digits.
NUMBER_TYPE = "decimal(38,18)"

# Partner email grammar: local part of letters, digits and & - _ . ' ; a first domain
# label of 1 to 63 letters, digits or hyphens; then one to six labels of two or more
# letters, digits or - & ' _ .
PARTNER_EMAIL_PATTERN = (
    r"^[A-Za-z0-9&\-_.']+@[A-Za-z0-9\-]{1,63}(\.[A-Za-z0-9\-&'_]{2,}){1,6}\z"
)
PARTNER_EMAIL_MAX = 254
# Contact email grammar: runs of letters, digits or _ joined by single . or - on both
# sides of @, the domain ending in a 2- or 3-character label.
CONTACT_EMAIL_PATTERN = (
    r"^[A-Za-z0-9_]+([.\-][A-Za-z0-9_]+)*@[A-Za-z0-9_]+([.\-][A-Za-z0-9_]+)*"
    r"\.[A-Za-z0-9_]{2,3}\z"
)
# Company (DUNS) number: 1 to 9 ASCII digits, after one trailing ".0" is dropped.
DUNS_PATTERN = r"^[0-9]{1,9}\z"
# Site number: ASCII letters and digits only.
ALNUM_PATTERN = r"^[A-Za-z0-9]+\z"
# Characters that count as white space in partner names: ASCII and Unicode spaces,
# the no-break spaces included.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(x) -> Column:
    """A bound as an exact decimal literal, so comparisons never go through doubles."""
    return F.lit(Decimal(str(x)))


def strip_money(c: Column | str) -> Column:
    """The cell with every ``$`` and ``,`` removed."""
    return F.translate(_c(c), "$,", "")


def is_number(c: Column | str) -> Column:
    """True when the cell, trimmed of spaces, is a plain decimal number."""
    return F.trim(_c(c)).rlike(NUMBER_PATTERN)


def to_number(c: Column | str) -> Column:
    """The cell as an exact decimal when it is a number; NULL otherwise.

    Values too large for the decimal type parse as NULL although they are numbers;
    use :func:`is_number` to tell them apart.  Of more than 18 decimals, those from the
    18th on become a single 1 unless all are zero: rounding to fewer places and
    comparisons with shorter numbers then give what the full value would."""
    t = F.trim(_c(c))
    short = F.regexp_replace(t, r"(\.[0-9]{17})[0-9]*[1-9][0-9]*\z", "$11")
    exact = F.when(F.length(t) > 19, F.when(t.rlike(r"\.[0-9]{19}"), F.regexp_replace(short, r"(\.[0-9]{18})0+\z", "$1")).otherwise(t)).otherwise(t)
    return F.when(t.rlike(NUMBER_PATTERN), exact.try_cast(NUMBER_TYPE))


def to_decimal(c: Column | str, places: int) -> Column:
    """The cell rounded half away from zero to ``places`` decimals, when it is a number:
    exact however many decimals it has, for up to 38 - ``places`` whole digits."""
    t = F.trim(_c(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal(38,{places})"))


# Digits of one group of ``digit_groups``: sums of billions of groups fit a bigint.
GROUP_DIGITS = 9


def digit_groups(c: Column | str) -> Column:
    """The number in a cell as an array of (place, value): signed groups of nine digits,
    place 0 ending at the point, without gaps.  Numbers of any length add up exactly when
    the values of each place do.  NULL for other cells."""
    t = F.trim(_c(c))
    whole = F.regexp_extract(t, r"^[+-]?0*([0-9]*)", 1)
    fraction = F.regexp_extract(t, r"\.([0-9]*?)0*\z", 1)
    above = F.greatest(F.ceil(F.length(whole) / GROUP_DIGITS), F.lit(1)).cast("int")
    below = F.ceil(F.length(fraction) / GROUP_DIGITS).cast("int")
    digits = F.concat(F.lpad(whole, above * GROUP_DIGITS, "0"), F.rpad(fraction, below * GROUP_DIGITS, "0"))
    number = F.struct(digits.alias("digits"), above.alias("above"), F.when(t.startswith("-"), -1).otherwise(1).alias("sign"))

    def groups(n: Column) -> Column:
        def group(i: Column) -> Column:
            value = F.substring(n["digits"], i * GROUP_DIGITS + 1, F.lit(GROUP_DIGITS)).cast("long") * n["sign"]
            return F.struct((n["above"] - 1 - i).alias("place"), value.alias("value"))

        return F.transform(F.sequence(F.lit(0), (F.length(n["digits"]) / GROUP_DIGITS).cast("int") - 1), group)

    # The outer lambda binds the digits, so that they are worked out once.
    return F.when(t.rlike(NUMBER_PATTERN), F.transform(F.array(number), groups)[0])


def adds_up_to(sums: Column, total: int) -> Column:
    """True when summed digit groups, an array of (place, value), make exactly ``total``."""
    limit = F.lit(10**GROUP_DIGITS)

    def carry(state: Column, group: Column) -> Column:
        value = state["carry"] + group["value"] - F.when(group["place"] == 0, F.lit(total)).otherwise(F.lit(0))
        return F.struct(F.floor(value / limit).cast("long").alias("carry"), (state["fits"] & (F.pmod(value, limit) == 0)).alias("fits"))

    start = F.struct(F.lit(0).cast("long").alias("carry"), F.lit(True).alias("fits"))
    return F.aggregate(F.array_sort(sums), start, carry, lambda state: state["fits"] & (state["carry"] == 0))


def sum_parts(c: Column | str) -> tuple[Column, Column]:
    """A number as its first six decimals and the rest (to 30 decimals), so that sums are
    rounded once, at their end; see ``rounded_sum``."""
    t = F.trim(_c(c))
    head = F.regexp_replace(t, r"(\.[0-9]{6})[0-9]+\z", "$1").try_cast("decimal(38,6)")
    tail = F.regexp_replace(t, r"^([+-]?)[0-9]+\.[0-9]{6}([0-9]+)\z", "$10.000000$2").try_cast("decimal(38,30)")
    number, long = t.rlike(NUMBER_PATTERN), t.rlike(r"\.[0-9]{7}")
    return F.when(number, head), F.when(number & long, tail)


def rounded_sum(head: Column, tail: Column) -> Column:
    """The sum of both parts, rounded to six decimals."""
    return (F.coalesce(head, F.lit(0)) + F.round(F.coalesce(tail, F.lit(0)), 6).cast("decimal(38,6)")).cast("decimal(38,6)")


def number_order(c: Column | str) -> Column:
    """A key that orders cells as the numbers they hold, whatever their length; NULL for
    other cells.  It holds the sign, the length of the whole part, and the digits; those
    of a negative number are mirrored, so that larger ones come first."""
    t = F.trim(_c(c))
    whole = F.regexp_extract(t, r"^[+-]?0*([0-9]*)", 1)
    fraction = F.regexp_extract(t, r"\.([0-9]*?)0*\z", 1)
    negative = t.startswith("-") & ((whole != F.lit("")) | (fraction != F.lit("")))

    def mirrored(digits: Column) -> Column:
        return F.translate(digits, "0123456789", "9876543210")

    def key(sign: int, size: Column, whole: Column, fraction: Column) -> Column:
        return F.struct(F.lit(sign).alias("sign"), size.alias("size"), whole.alias("whole"), fraction.alias("fraction"))

    below = key(-1, -F.length(whole), mirrored(whole), F.concat(mirrored(fraction), F.lit("~")))
    return F.when(t.rlike(NUMBER_PATTERN), F.when(negative, below).otherwise(key(1, F.length(whole), whole, fraction)))


def number_in(c: Column | str, lo, hi, hi_open: bool = False) -> Column:
    """True when the cell is a number in [lo, hi] (or [lo, hi) with ``hi_open``)."""
    v = to_number(c)
    upper = (v < _num(hi)) if hi_open else (v <= _num(hi))
    return F.coalesce(is_number(c) & (v >= _num(lo)) & upper, F.lit(False))


def is_amount(c: Column | str, lo=0, hi=10**12) -> Column:
    """True when the cell, less ``$`` and ``,``, is a number in [lo, hi)."""
    return number_in(strip_money(c), lo, hi, hi_open=True)


def to_amount(c: Column | str) -> Column:
    """The cell less ``$`` and ``,`` as an exact decimal, when it is a number."""
    return to_number(strip_money(c))


def quantity_in(c: Column | str, lo, hi) -> Column:
    """True when the cell, less ``$`` and ``,`` and rounded half away from zero to a
    whole number, lies in [lo, hi]."""
    s = strip_money(c)
    v = F.round(to_number(s), 0)
    return F.coalesce(is_number(s) & (v >= _num(lo)) & (v <= _num(hi)), F.lit(False))


def score_in(c: Column | str, lo, hi) -> Column:
    """True when the cell is a number that, rounded half away from zero to two
    places, lies in [lo, hi]."""
    v = F.round(to_number(c), 2)
    return F.coalesce(is_number(c) & (v >= _num(lo)) & (v <= _num(hi)), F.lit(False))


def to_score(c: Column | str) -> Column:
    """The cell rounded half away from zero to two places, when it is a number."""
    return F.round(to_number(c), 2)


def is_whole(c: Column | str) -> Column:
    """True when the cell, trimmed of spaces, is ASCII digits only."""
    return F.trim(_c(c)).rlike(WHOLE_PATTERN)


def to_whole(c: Column | str) -> Column:
    """The cell as a whole number when it is ASCII digits after trimming."""
    t = F.trim(_c(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("decimal(38,0)"))


def whole_in(c: Column | str, lo, hi) -> Column:
    """True when the cell is ASCII digits (after trimming) with value in [lo, hi]."""
    v = to_whole(c)
    return F.coalesce(is_whole(c) & (v >= _num(lo)) & (v <= _num(hi)), F.lit(False))


def is_partner_email(c: Column | str) -> Column:
    """True when the trimmed cell follows the partner email grammar."""
    t = F.trim(_c(c))
    return (F.length(t) <= PARTNER_EMAIL_MAX) & t.rlike(PARTNER_EMAIL_PATTERN)


def is_contact_email(c: Column | str) -> Column:
    """True when the untrimmed cell follows the contact email grammar."""
    return _c(c).rlike(CONTACT_EMAIL_PATTERN)


def is_duns(c: Column | str) -> Column:
    """True when the cell, trimmed and less one trailing ``.0``, is 1 to 9 digits."""
    return F.regexp_replace(F.trim(_c(c)), r"\.0\z", "").rlike(DUNS_PATTERN)


def is_alnum(c: Column | str) -> Column:
    """True when the cell is one or more ASCII letters and digits, nothing else."""
    return _c(c).rlike(ALNUM_PATTERN)


def tier(c: Column | str) -> Column:
    """The tier level when, trimmed, it is ASCII digits; NULL otherwise."""
    return to_whole(c)


def name_key(c: Column | str) -> Column:
    """A partner name folded for matching: outer white space removed, inner runs made
    one space, Unicode lower case.  Empty keys become NULL."""
    folded = F.lower(
        F.regexp_replace(
            F.regexp_replace(_c(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z", ""),
            f"{WHITE_SPACE_CLASS}+",
            " ",
        )
    )
    return F.when(folded != F.lit(""), folded)


def canonical_header(c: Column | str) -> Column:
    """A header as a snake-case column name: lower case, ``#`` as the word number, each
    run of characters other than ASCII letters and digits as ``_``, ``_`` stripped."""
    s = F.lower(_c(c))
    s = F.regexp_replace(s, "#", " number ")
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+\\z", "")


def all_null(cols) -> Column:
    """True when every listed column is NULL."""
    return F.coalesce(*[F.col(c) for c in cols]).isNull() if len(cols) > 1 else F.col(cols[0]).isNull()
