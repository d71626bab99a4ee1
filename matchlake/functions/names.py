"""Normalize names so that spellings differing only in accents, case or whitespace compare equal."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from matchlake.runtime import register_module_by_value

register_module_by_value(__name__)


def _normalize_string(name: str) -> str:
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char)[0] != "M"
    )
    return " ".join("".join(base_chars).lower().split())


def _normalize_series(names: pd.Series) -> pd.Series:
    return names.map(_normalize_string, na_action="ignore")


def normalize_name(name: Column | str) -> Column:
    """Lowercase ``name`` and strip accents and extra whitespace. Uses a UDF as Spark lacks Unicode decomposition."""
    return pandas_udf(_normalize_series, "string")(name)
