"""Text normalisation that needs Python's Unicode tables."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Executors run this module's helpers inside tasks; shipping them by value
# means the executors' Python need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalize(value: object) -> object:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    text = unicodedata.normalize("NFC", str(value).strip()).lower()
    return text or None


@F.pandas_udf(T.StringType())
def _normalize_email_udf(values: pd.Series) -> pd.Series:
    return values.map(_normalize)


def normalize_email(column: Column | str) -> Column:
    """Email address with surrounding white space removed, Unicode NFC applied
    and Unicode lower case; NULL when nothing is left.

    Spark has no NFC normalisation, so this one step runs as an Arrow-batched
    pandas UDF.
    """
    column = F.col(column) if isinstance(column, str) else column
    return _normalize_email_udf(column)


# Characters Python's str.strip() removes from ASCII text: the usual white
# space plus the four ASCII separator controls.
_ASCII_SPACE = r"[\s\x1c-\x1f]"


def _ascii_normalized(column: Column) -> Column:
    trimmed = F.regexp_replace(column, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")
    lowered = F.lower(trimmed)
    return F.when(lowered != "", lowered)


def with_normalized_text(df: DataFrame, outputs: dict[str, Column | str]) -> DataFrame:
    """Add normalised text columns (as ``normalize_text``), computing them in
    the JVM for rows whose inputs are all ASCII and sending only the other
    rows through Python. ASCII text is unchanged by NFC, so both paths agree;
    the two halves are a filter and a union over the same input, and Spark
    reuses the input's shuffle for both."""
    sources = {name: F.col(c) if isinstance(c, str) else c for name, c in outputs.items()}
    ascii_only = F.lit(True)
    for c in sources.values():
        ascii_only = ascii_only & F.coalesce(~c.rlike("[^\\x00-\\x7F]"), F.lit(True))
    plain = df.where(ascii_only).withColumns({n: _ascii_normalized(c) for n, c in sources.items()})
    other = df.where(~ascii_only).withColumns({n: normalize_text(c) for n, c in sources.items()})
    return plain.unionByName(other)


def normalize_text(column: Column | str) -> Column:
    """Text trimmed of surrounding white space, NFC-normalised and in Unicode
    lower case; NULL when empty. Composed and decomposed accents compare
    equal afterwards."""
    return normalize_email(column)


# Words that name a legal form rather than the business itself.
LEGAL_FORMS = ("ltd", "limited", "pty", "llc", "inc", "co", "corp", "gmbh", "ltda", "sa", "srl", "bv", "ag", "plc")


def name_key_from_normalized(text: Column | str) -> Column:
    """The company-name key of already normalised text (see
    ``business_name_key``)."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.split(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), " ")
    kept = F.filter(words, lambda w: (w != "") & ~w.isin(*LEGAL_FORMS))
    key = F.array_join(kept, " ")
    return F.when(key != "", key)


def business_name_key(column: Column | str) -> Column:
    """A comparison key for company names: normalised text split into words
    of letters and digits, legal-form words dropped, rejoined by spaces."""
    return name_key_from_normalized(normalize_text(column))
