"""Relationship classification codes.

A relationship table holds many relationship types in one column. The type id
is the lower-case SHA-256 hex of a classification string ``CL|<scheme>|<value>``.
"""

from __future__ import annotations

import hashlib

# The classification strings the warehouse jobs follow.
IP_X_OU = "CL|IP_X_IP_TP|IP_X_OU"  # party -> primary organisation unit
IP_X_GUARANTOR = "CL|IP_X_IP_TP|IP_X_GUARANTOR"  # party -> party that guarantees for it
IP_X_LO = "CL|IP_X_CL_TP|IP_X_LO_TP"  # party -> location classification
MASTER_PRODUCT = "CL|AR_X_PD_TP|MASTER_PRODUCT"  # arrangement -> master product
AR_X_CST = "CL|AR_X_IP_TP|AR_X_CST"  # arrangement -> holder (customer)
AR_X_OU = "CL|AR_X_IP_TP|AR_X_OU"  # arrangement -> servicing unit

KNOWN = (IP_X_OU, IP_X_LO, MASTER_PRODUCT, AR_X_CST, AR_X_OU)


def type_id(classification: str) -> str:
    """Type id stored in relationship tables for a classification string."""
    return hashlib.sha256(classification.encode("utf-8")).hexdigest()


def role_name(classification: str) -> str:
    """Short role name: the last part of the classification string."""
    return classification.rsplit("|", 1)[-1]
