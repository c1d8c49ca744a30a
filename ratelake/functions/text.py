"""Unicode clean-up of catalogue labels (Spark has no built-in NFC normalisation).

These run as Arrow-batched pandas UDFs over catalogue rows only (one per
series).  The module is shipped to executors by value, so workers need no
installed copy of this package.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc(x):
    return None if x is None else unicodedata.normalize("NFC", x.strip())


def _trim(x):
    return None if x is None else x.strip()


@pandas_udf(StringType())
def nfc_strip(s: pd.Series) -> pd.Series:
    """Trim surrounding white space (any Unicode space) and compose to NFC."""
    return s.map(_nfc)


@pandas_udf(StringType())
def strip_text(s: pd.Series) -> pd.Series:
    """Trim surrounding white space, any Unicode space included."""
    return s.map(_trim)
