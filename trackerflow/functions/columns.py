"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Source timestamps: offset, optional milliseconds, e.g. 2011-05-18T15:37:07.000+0200.
SOURCE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]Z"
# Human-readable UTC date text of comments and attachment lines.
MEDIUM_FORMAT = "MMM d, yyyy h:mm:ss a"
EMAILS_MEANING_NONE = ("", "non-valid@e-mail.null")
EPOCH = "1970-01-01 00:00:00"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` computed once per row.

    The value is the output of a one-row generator rather than a projection:
    the optimizer would otherwise push any later filter on a column derived
    from it below, and evaluate the expression again at each reference.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def parse_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: column ``text`` parsed once as VARIANT, or null when it is not one whole JSON value.

    The parser stops after the first value.  The text is therefore parsed as
    the first of two elements of a list whose second is the text's own
    checksum: text after the value, or a bracket that closes the list, moves it.
    """
    pair = once(df, "_pair", F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"'), F.md5(text), F.lit('"]'))))
    whole = F.expr(f"try_variant_get(_pair, '$[1]', 'string') = md5({text})")
    return once(pair, name, F.when(whole, F.expr("variant_get(_pair, '$[0]', 'variant')"))).drop("_pair")


def parse_instant(c) -> Column:
    """Offset timestamp text to an instant; null when it does not parse."""
    return F.try_to_timestamp(col(c), F.lit(SOURCE_TS_FORMAT))


def release_date(release, user_release) -> Column:
    """releaseDate as yyyy-MM-dd, else userReleaseDate as d/MMM/yy (2000-2099) or d/MMM/yyyy."""
    return F.coalesce(
        F.try_to_date(col(release), "yyyy-MM-dd"),
        F.try_to_date(col(user_release), "d/MMM/yy"),
        F.try_to_date(col(user_release), "d/MMM/yyyy"),
    )


def medium_utc(ts) -> Column:
    """Instant as English medium date text in UTC, e.g. 'May 8, 2011 1:37:07 PM UTC'."""
    return F.concat(F.date_format(col(ts), MEDIUM_FORMAT), F.lit(" UTC"))


def iso_instant(ts) -> Column:
    """ISO-8601 UTC text with seconds, adding milliseconds only when they are non-zero."""
    c = col(ts)
    return F.when(c.isNull(), None).when(
        F.date_format(c, "SSS") == "000", F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    ).otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))


def clean_email(c) -> Column:
    """An empty email or the placeholder address means no email."""
    c = col(c)
    return F.when(c.isin(*EMAILS_MEANING_NONE), F.lit(None).cast("string")).otherwise(c)


def at_free(c) -> Column:
    """Replace every '@' with '-at-' so that display text never mentions anyone."""
    return F.replace(col(c), F.lit("@"), F.lit("-at-"))


def version_title(name, prefix: str) -> Column:
    """Version name without one leading product prefix, trimmed of U+0000-U+0020."""
    c = col(name)
    stripped = F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
    return F.regexp_replace(stripped, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def issue_ref(key, key_prefix: str) -> Column:
    """A source key of the same project as '#<rest>'; other keys give null (no digit check)."""
    c = col(key)
    return F.when(c.startswith(key_prefix), F.concat(F.lit("#"), F.substring(c, len(key_prefix) + 1, 1 << 30)))


def lookup(mapping: dict, c) -> Column:
    """Exact lookup in a literal map; null when the key is not there."""
    if not mapping:
        return F.lit(None).cast("string")
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, col(c))


def lookup_or_keep(mapping: dict, c) -> Column:
    """Lookup that falls back to the key itself."""
    return F.coalesce(lookup(mapping, c), col(c))


def user_display(name, display_name, login) -> Column:
    """'@login' when mapped; else the name, or 'Display (name)' when they differ (after at_free)."""
    d, n = at_free(display_name), at_free(name)
    return F.when(col(login).isNotNull(), F.concat(F.lit("@"), col(login))).when(
        d == n, n).otherwise(F.concat(d, F.lit(" ("), n, F.lit(")")))

