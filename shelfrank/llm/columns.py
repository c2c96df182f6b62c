"""Text column expressions and helpers for adding columns to DataFrames with arbitrary schemas."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
)

from shelfrank.operators.skew import lookup_join

WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 250_000


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def word_count(text: Column) -> Column:
    """Count the words in the text, as tokenized by ``words``."""
    return size(words(text)).cast("long")


def null_to_empty(text: Column) -> Column:
    """Cast to string and replace null with an empty string."""
    return coalesce(text.cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def digest(text: Column) -> Column:
    """Hash text to a 16-byte key (truncated SHA-256). Null maps to a distinct, empty digest."""
    return coalesce(substring(unhex(sha2(text.cast("binary"), 256)), 1, 16), lit(b""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names.

    Using a generator evaluates the struct once per row, because Spark does not inline it into downstream filters.
    """
    expanded = inline(array(struct_col))
    return df.drop(*df.select(expanded).columns).select("*", expanded)


def attach(
    df: DataFrame, join_key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, matching ``join_key`` to its first column. ``how`` is inner, left, semi or anti.

    The lookup must be materialized, with narrow, fixed-width rows. It is broadcast if small, and otherwise joined
    with hot keys salted. Its non-key columns replace those of the same names, and no other names can collide.
    """
    lookup_key, *value_cols = lookup.columns
    if how in ("semi", "anti"):
        value_cols = []
    replaced_names = {name.lower() for name in value_cols}
    retained_cols = [
        col(_quote_identifier(name))
        for name in df.columns
        if name.lower() not in replaced_names
    ]
    packed = df.select(join_key.alias(lookup_key), struct(*retained_cols).alias("_row"))
    if lookup.count() <= MAX_BROADCAST_ROWS:
        joined = packed.join(broadcast(lookup), lookup_key, how)
    else:
        joined = lookup_join(packed, lookup, [lookup_key], how)
    return joined.select("_row.*", *value_cols)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
