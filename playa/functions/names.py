"""Normalize county names and codes for exact or fuzzy matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from playa.functions import ColumnOrName
from playa.schemas import STRING

# Suffixes used in full county names.
COUNTY_SUFFIXES = ("county", "parish", "borough", "region")
COUNTY_CODE_DIGITS = 5


@F.pandas_udf(STRING)
def _decompose(names: pd.Series) -> pd.Series:
    """Apply Unicode NFD normalization, for which Spark has no built-in function."""
    return names.str.normalize("NFD")


def fold_name(name: ColumnOrName) -> Column:
    """Lowercase ``name``, strip accents, normalize whitespace and remove one trailing suffix such as "County"."""
    unaccented = F.lower(F.regexp_replace(_decompose(name), r"\p{M}", ""))
    normalized = F.trim(F.regexp_replace(unaccented, r"[ \t\r\n]+", " "))
    return F.regexp_replace(normalized, rf" (?:{'|'.join(COUNTY_SUFFIXES)})\z", "")


def padded_code(code: ColumnOrName) -> Column:
    """Left-pad a county code to restore zeros lost in numeric conversion. Longer codes are not truncated."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(COUNTY_CODE_DIGITS)), "0")
