"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

from wardledger.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property, in code point order.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace; unlike `trim`, this covers tabs, newlines and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparisons that ignore case and surrounding whitespace."""
    return lower(strip(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def extract_first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first regex match, or null. Unlike `regexp_substr`, this evaluates the regex only once."""
    return get(regexp_extract_all(text, lit(pattern), 0), 0)


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def _capitalize(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters: `o'BRIEN` becomes `O'Brien`, whereas `initcap` returns `O'brien`."""
    text = as_column(text)
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = transform(
        tokens,
        lambda token: when(token.rlike(r"^\p{L}"), _capitalize(token)).otherwise(token),
    )
    return when(text.rlike(r"^\p{L}+\z"), _capitalize(text)).otherwise(
        array_join(capitalized, "")
    )
