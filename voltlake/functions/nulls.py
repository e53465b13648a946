"""Missing-cell handling for text feeds.

Utilities send missing cells either as real nulls or as one of the usual
spreadsheet / dataframe null spellings.  Only an exact match counts: no trimming
and no case folding, so ``' null'`` stays text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "missing" (the common CSV reader defaults), in the
# order they are usually listed.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "null",
    "NULL",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def missing_to_null(c: Column | str) -> Column:
    """Return the cell text, or NULL when it is null or exactly a null token."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*NULL_TOKENS), c)
