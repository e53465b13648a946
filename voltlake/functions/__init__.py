"""Column expressions used by the operators: all built-in Spark functions."""

from voltlake.functions.calendar import bucket_bounds, period_unit, to_naive_utc
from voltlake.functions.inference import meter_utility, service_point_utility
from voltlake.functions.nulls import NULL_TOKENS, missing_to_null
from voltlake.functions.parsing import add_seconds, parse_compact_date, parse_decimal, parse_iso_instant
from voltlake.functions.privacy import MASK, MaskingPolicy, mask_pii, pii_columns, redact, zip3

__all__ = [
    "MASK",
    "NULL_TOKENS",
    "MaskingPolicy",
    "add_seconds",
    "bucket_bounds",
    "mask_pii",
    "meter_utility",
    "missing_to_null",
    "parse_compact_date",
    "parse_decimal",
    "parse_iso_instant",
    "period_unit",
    "pii_columns",
    "redact",
    "service_point_utility",
    "to_naive_utc",
    "zip3",
]
