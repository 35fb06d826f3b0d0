"""Column expressions for cleaning, normalising and tokenising text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    initcap,
    instr,
    lit,
    regexp_extract_all,
    replace,
    substr,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# The code points with the Unicode property White_Space.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# English negation words; 't' is the token that `words` produces from "n't".
NEGATIONS = ["no", "not", "never", "hardly", "without", "t"]


def fold(column: str) -> Column:
    """Normalise a name for comparison: decompose it, strip diacritics and convert to lower case.

    Spark has no function for Unicode decomposition, so non-ASCII text goes through its bundled
    ICU library via `reflect`. Spark does not allow this call inside a join condition or an
    aggregate function: select the normalised text as a column first.
    """
    decomposed = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {column}, false)"
    unaccented = rf"regexp_replace({decomposed}, r'\p{{M}}+', '')"
    return expr(
        f"lower(if(octet_length({column}) > length({column}), {unaccented}, {column}))"
    )


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def plain_spaces(text: Column | str) -> Column:
    """Replace no-break spaces with regular spaces."""
    return replace(text, lit(NO_BREAK_SPACE), lit(" "))


def drop_icon(label: Column | str) -> Column:
    """What follows the first space of a label such as '⭐ Overall Score'; all of it without one."""
    normalised = plain_spaces(label)
    return substr(normalised, instr(normalised, " ") + 1)


def tab_key(label: Column | str) -> Column:
    """Convert a tab label to its PascalCase key: 'pros AND  cons' becomes 'ProsAndCons'."""
    return replace(initcap(label), lit(" "), lit(""))


def words(normalised_text: Column | str) -> Column:
    """Split text into an ordered array of alphanumeric tokens."""
    return regexp_extract_all(normalised_text, lit(r"[\p{L}\p{N}]+"), 0)
