"""Text expressions for cleaning: white-space stripping, title case, email shape.

All are built-in column expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A character allowed in the name and domain of an email: a letter or decimal
# digit of any script, underscore, dot or hyphen.
_EMAIL_CHAR = r"[\p{L}\p{Nd}_.\-]"
# The whole email: name, '@', domain, a dot, then letters, digits or underscores;
# one final line feed is tolerated.
EMAIL_PATTERN = _EMAIL_CHAR + "+@" + _EMAIL_CHAR + r"+\.[\p{L}\p{Nd}_]+\n?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters as one string, for trim.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays.

    ``trim`` with an explicit character set does this without a regular expression.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def _upper_letter(letter: Column) -> Column:
    """A letter in upper case.

    One that would become two letters is put in title case ('ß' gives 'Ss'), or stays if
    that would change again the next time.
    """
    title = F.initcap(letter)
    again = F.concat(F.upper(F.substring(title, 1, 1)), F.lower(F.substring(title, 2, 9)))
    return F.when(F.length(F.upper(letter)) == 1, F.upper(letter)).when(again == title, title).otherwise(letter)


def title_case(c: Column | str) -> Column:
    """In every maximal run of letters, upper-case the first and lower-case the rest.

    Other characters, inner spaces included, are kept as they are, so 'v-neck'
    gives 'V-Neck' and "o'neil 4k" gives "O'Neil 4K". Null stays null.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(p.rlike(r"^\p{L}"),
                         F.concat(_upper_letter(F.substring(p, 1, 1)),
                                  F.lower(F.replace(F.substring(p, 2, 1 << 30), F.lit("İ"), F.lit("i")))))
        .otherwise(p))
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def clean_name(c: Column | str) -> Column:
    """Strip surrounding white space, then title-case; applying it twice changes nothing."""
    return title_case(strip_white_space(c))


def is_valid_email(c: Column | str) -> Column:
    """True when the whole value has the shape name@domain.suffix; null counts as invalid."""
    return F.coalesce(_col(c).rlike("^" + EMAIL_PATTERN + r"\z"), F.lit(False))
