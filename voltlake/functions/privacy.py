"""Address masking for external consumers.

The policy is narrow on purpose: street, house number and unit are replaced by
a fixed marker and the ZIP is cut to its three-digit area.  City, state and all
IDs stay visible.  Masking fails closed: every access level other than exactly
``'internal'`` masks.  The level is a plain argument, so this is a data
transformation, not access control.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK = "***MASKED***"
INTERNAL = "internal"


def redact(c: Column | str) -> Column:
    """Non-null text becomes the mask marker; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.lit(MASK))


def zip3(c: Column | str) -> Column:
    """First three characters plus ``'**'`` (``'14850-1234'`` -> ``'148**'``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 3), F.lit("**")))


@dataclass(frozen=True)
class MaskingPolicy:
    """Which columns are redacted and which are generalized."""

    redacted: tuple[str, ...] = ("street", "house_num", "house_supp")
    generalized_zip: str = "zip"

    @property
    def columns(self) -> list[str]:
        """All columns the policy touches, for audit listings."""
        return [*self.redacted, self.generalized_zip]

    def apply(self, df: DataFrame, level: str = "external") -> DataFrame:
        if level == INTERNAL:
            return df
        present = set(df.columns)
        changes = {c: redact(c) for c in self.redacted if c in present}
        if self.generalized_zip in present:
            changes[self.generalized_zip] = zip3(self.generalized_zip)
        return df.withColumns(changes) if changes else df


DEFAULT_POLICY = MaskingPolicy()


def mask_pii(df: DataFrame, level: str = "external", policy: MaskingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Mask address columns unless ``level`` is exactly ``'internal'``."""
    return policy.apply(df, level)


def pii_columns(policy: MaskingPolicy = DEFAULT_POLICY) -> list[str]:
    return policy.columns
