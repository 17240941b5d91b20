"""Clinical warning rules and ward indicators, as SQL expressions over an hourly record."""

from __future__ import annotations

# Warning thresholds: systolic blood pressure in mmHg and respiratory rate in breaths per minute.
LOW_SBP = 100
FAST_RESP = 22


def low_sbp_flag(sbp: str = "sbp") -> str:
    return f"if({sbp} <= {LOW_SBP}, 1, 0)"


def fast_resp_flag(resp: str = "resp") -> str:
    return f"if({resp} >= {FAST_RESP}, 1, 0)"


def risk_points(sbp: str = "sbp", resp: str = "resp") -> str:
    """Return SQL that scores one point for each rule met; a null value scores zero."""
    return f"({low_sbp_flag(sbp)} + {fast_resp_flag(resp)})"


RISK_FLAG = f"greatest({low_sbp_flag()}, {fast_resp_flag()})"

_OTHER_WARD = "(unit1 IS NULL AND unit2 IS NULL) OR (unit1 = 0 AND unit2 = 0)"

# A record with one unit missing and the other 0 belongs to none of the three wards.
WARD_INDICATORS = {
    "unit1": "coalesce(unit1, 0)",
    "unit2": "coalesce(unit2, 0)",
    "unit3": f"if({_OTHER_WARD}, 1, 0)",
}
WARD_NAME = f"""CASE WHEN unit1 = 1 THEN 'unit1' WHEN unit2 = 1 THEN 'unit2'
    WHEN {_OTHER_WARD} THEN 'unit3' ELSE 'none' END"""


def rate_bin(rate: str) -> str:
    """Return SQL that rounds a rate half up to a whole number, with an extra 0.5 bin for infrequent labs."""
    return f"if({rate} > 0.15D AND {rate} < 0.5D, 0.5D, double(floor({rate} + 0.5D)))"
