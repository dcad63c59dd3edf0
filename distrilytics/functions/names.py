"""Normal form of a person's name, to find spellings the reports keep apart."""

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

# Python code that runs in tasks is shipped by value, so executors need
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s).strip() if isinstance(s, str) else s)


def normal_name(name: Column | str) -> Column:
    """Unicode NFC, surrounding white space removed, then lower case.

    Spark has no Unicode normalisation, so NFC and the Unicode-aware trim run
    as an Arrow-batched pandas UDF; lower-casing stays in the JVM. Apply it to
    distinct names rather than to every sale row.
    """
    name = F.col(name) if isinstance(name, str) else name
    return F.lower(_nfc(name))
