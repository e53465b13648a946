"""Filling a missing utility tag from ID prefixes.

Utility 1 IDs carry ``SP-`` (service points) and ``MTR-`` (meters) prefixes;
utility 2 IDs are bare digits.  Prefixes compare exactly: case and leading
spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTILITY1 = "UTILITY1"
UTILITY2 = "UTILITY2"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_point_utility(service_point_id: Column | str) -> Column:
    """``'UTILITY1'`` when the ID starts with ``'SP-'``, else ``'UTILITY2'``."""
    return F.when(_col(service_point_id).startswith("SP-"), F.lit(UTILITY1)).otherwise(F.lit(UTILITY2))


def meter_utility(service_point_id: Column | str, meter_id: Column | str) -> Column:
    """Tests the service point ID when present, else the meter ID, for ``SP-``/``MTR-``."""
    probe = F.coalesce(_col(service_point_id), _col(meter_id))
    return (
        F.when(probe.startswith("SP-") | probe.startswith("MTR-"), F.lit(UTILITY1))
        .otherwise(F.lit(UTILITY2))
    )
