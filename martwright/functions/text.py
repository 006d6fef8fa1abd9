"""Text normal form for finding spelling variants.

Spark has no Unicode NFKC or full case folding built in, so this one step is
a vectorised pandas UDF.  Callers apply it to *distinct* values only, which
keeps the Python work proportional to the vocabulary, not to the rows.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property, in code point order:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normal_form_text(value: str | None) -> str | None:
    """NFKC, trimmed of Unicode white space, case folded."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip(WHITE_SPACE).casefold()


# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def _normal_form(values: pd.Series) -> pd.Series:
    return values.map(normal_form_text, na_action="ignore")


def normal_form(col: Column) -> Column:
    """Column version of :func:`normal_form_text` (Arrow-batched)."""
    return _normal_form(col)
