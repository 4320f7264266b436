"""Pipe-delimited bulk-load text (the COPY text a database loader reads)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def quote_text(s: Column) -> Column:
    """Wrap in double quotes, double inner quotes, write LF as \\n and CR as \\r."""
    body = F.replace(F.replace(F.replace(s, F.lit('"'), F.lit('""')),
                               F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.concat(F.lit('"'), body, F.lit('"'))


def copy_field(c: Column, kind: str) -> Column:
    """One field of a bulk-load line.

    ``kind`` is ``"number"`` (bare, NULL empty), ``"text"`` (quoted, NULL and ''
    empty) or ``"text_keep_empty"`` (quoted, '' written as ``""``).
    """
    if kind == "number":
        return F.coalesce(c.cast("string"), F.lit(""))
    if kind == "text":
        return F.when(c.isNull() | (c == ""), F.lit("")).otherwise(quote_text(c))
    if kind == "text_keep_empty":
        return F.when(c.isNull(), F.lit("")).otherwise(quote_text(c))
    raise ValueError(f"unknown field kind {kind!r}")


def copy_line(fields: list[Column]) -> Column:
    """Join already-encoded fields with the separator."""
    return F.concat_ws(SEPARATOR, *fields)
