"""Table operators: conform, dedup, lookups, rollups, quantiles and merges."""

from voltlake.operators.conform import (
    attach_meter_service_point,
    conform_meters,
    conform_readings,
    conform_service_points,
)
from voltlake.operators.dedup import first_per_key, last_per_key, pick_per_key
from voltlake.operators.joins import key_exists, left_lookup
from voltlake.operators.merge import upsert
from voltlake.operators.quantiles import approx_quantile_columns, exact_quantiles
from voltlake.operators.rollup import usage_rollup

__all__ = [
    "approx_quantile_columns",
    "attach_meter_service_point",
    "conform_meters",
    "conform_readings",
    "conform_service_points",
    "exact_quantiles",
    "first_per_key",
    "key_exists",
    "last_per_key",
    "left_lookup",
    "pick_per_key",
    "upsert",
    "usage_rollup",
]
