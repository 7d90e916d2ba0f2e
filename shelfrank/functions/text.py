"""Column expressions that render catalogue rows as encoder text.

Everything here is a plain ``Column`` so it runs inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.config import VECTOR_DIM

# White space removed from the two ends of the item text: the characters Python's
# str.isspace() accepts (ASCII white space, the separators 0x1c-0x1f, NEL, NBSP and
# the Unicode space separators).
_EDGE_SPACE = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

# The seven labelled lines of an item's text, in order, with the catalogue column of each.
ITEM_TEXT_FIELDS = (
    ("Title", "title"),
    ("Author", "author"),
    ("Category", "category_name"),
    ("Seller", "seller_username"),
    ("Price", "price"),
    ("Rating", "rating_avg"),
    ("Purchase count", "purchase_count"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element array
    mapped by a lambda), so a large expression is not repeated."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _place_digits(neg: Column, lead: Column, frac: Column, exp: Column) -> Column:
    """Python's layout of sign, digits and decimal exponent."""
    digits = F.concat(lead, frac)
    n_digits = F.length(digits)
    # Plain notation for exponents 0..15: digits shifted right of the point.
    int_part = F.when(n_digits <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(
        F.substring(digits, F.lit(1), exp + 1))
    frac_part = F.when(n_digits <= exp + 1, F.lit("0")).otherwise(F.substring(digits, exp + 2, F.lit(1_000)))
    plain_big = F.concat(neg, int_part, F.lit("."), frac_part)
    # Plain notation for exponents -4..-1.
    plain_small = F.concat(neg, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # Exponent notation: mantissa without a trailing ".0", exponent signed, at least two digits.
    mantissa = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string")))
        .otherwise(F.abs(exp).cast("string")),
    )
    scientific = F.concat(neg, mantissa, F.lit("e"), exp_text)
    return (F.when((exp >= 0) & (exp <= 15), plain_big)
            .when((exp >= -4) & (exp < 0), plain_small)
            .otherwise(scientific))


def shortest_double_text(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Plain notation with at least one fractional digit from 1e-4 up to 1e16
    (``12500000.0``, ``4.5``, ``0.0``), exponent notation otherwise (``1e-05``,
    ``1.5e+16``), ``nan`` and ``inf`` for the special values.  The digits are
    the shortest ``%.Ne`` rendering that parses back to the same double; they
    are then placed in plain or exponent form.
    """
    x = _col(c).cast("double")
    renderings = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x),
    )
    shortest = F.element_at(F.filter(renderings, lambda r: r.cast("double") == x), 1)
    pattern = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"

    def layout(s: Column) -> Column:
        parts = F.struct(
            F.regexp_extract(s, pattern, 1).alias("neg"),
            F.regexp_extract(s, pattern, 2).alias("lead"),
            F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", "").alias("frac"),
            F.regexp_extract(s, pattern, 4).cast("int").alias("exp"),
        )
        return _let(parts, lambda p: _place_digits(p["neg"], p["lead"], p["frac"], p["exp"]))

    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(_let(shortest, layout))
    )


def value_text(c: Column | str, data_type: str) -> Column:
    """How one catalogue value is written into the item text; NULL becomes ``None``."""
    x = _col(c)
    if data_type in ("double", "float"):
        rendered = shortest_double_text(x)
    else:
        rendered = x.cast("string")
    return F.coalesce(rendered, F.lit("None"))


def item_text(books_schema_types: dict[str, str]) -> Column:
    """The seven ``Label: value`` lines of an item, trimmed at both ends.

    ``books_schema_types`` maps catalogue column names to their simple type
    names (``dict(df.dtypes)``), so numbers are rendered by type.
    """
    lines = [
        F.concat(F.lit(f"{label}: "), value_text(name, books_schema_types.get(name, "string")))
        for label, name in ITEM_TEXT_FIELDS
    ]
    text = F.concat_ws("\n", *lines)
    return F.regexp_replace(text, f"^{_EDGE_SPACE}+|{_EDGE_SPACE}+$", "")


def tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{N}]+"), 0)


def token_buckets(text: Column | str, dim: int = VECTOR_DIM) -> Column:
    """Bucket of every token: its MD5's first eight hex digits as an integer, modulo ``dim``."""
    return F.transform(
        tokens(text),
        lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int"),
    )


def hashed_embedding(text: Column | str, dim: int = VECTOR_DIM) -> Column:
    """Hashed bag of tokens: element ``b`` counts the tokens that fall in bucket ``b``.

    A lexical stand-in for a sentence encoder that needs no model and runs as a
    Spark expression.  Counts are not normalised.
    """
    # One pass over the tokens: the bucket list is evaluated once per row and
    # folded into the count vector.
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return F.aggregate(
        token_buckets(text, dim),
        zeros,
        lambda acc, b: F.transform(acc, lambda v, i: F.when(i == b, v + F.lit(1.0).cast("float")).otherwise(v)),
    )
