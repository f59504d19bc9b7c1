"""Declared schemas of the raw exports and of the clean tables.

Raw exports are read with these schemas, never inferred: text stays text
(dates are month/day/year strings, prices are currency text) so that the
cleaning jobs decide how each value is repaired or rejected.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DateType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "price_list": _struct(("dummy", S), ("band", S), ("price", S)),
    "renewing_customers": _struct(
        ("dummy_col", S), ("coref", S), ("renewaldate", S), ("employees", I),
        ("product", S), ("prospectstatus", S), ("prospectoutcome", S),
        ("clients", I), ("price", S),
    ),
    "supplemental_data": _struct(
        ("dummy", S), ("coref", S), ("registrationdate", S), ("ssipmember", S),
        ("companytype", S), ("industrysector", S),
    ),
    "current_live_customers": _struct(
        ("coref", S), ("subsidiarytype", S), ("noofsubsidiaries", I),
        ("holdingcoref", S), ("noofanchorings", I), ("accountstage", S),
        ("accountstagedate", S), ("membershipstatus", S), ("registrationdate", S),
        ("renewaldate", S), ("auditstatus", S), ("auditstatusdate", S),
        ("package", S), ("band", S), ("tenure", I), ("price", MONEY),
    ),
}

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "price_list": _struct(("band", S), ("price", MONEY)),
    "renewing_customers": _struct(
        ("coref", S), ("renewaldate", D), ("employees", I), ("product", S),
        ("prospectstatus", S), ("prospectoutcome", S), ("clients", I),
        ("price", MONEY), ("band", S), ("prospectstatus_category", S),
    ),
    "supplemental_data": _struct(
        ("coref", S), ("registrationdate", D), ("ssipmember", S),
        ("companytype", S), ("industrysector", S),
    ),
    "current_live_customers": _struct(
        ("coref", S), ("subsidiarytype", S), ("noofsubsidiaries", I),
        ("holdingcoref", S), ("noofanchorings", I), ("accountstage", S),
        ("accountstagedate", D), ("membershipstatus", S), ("registrationdate", D),
        ("renewaldate", D), ("auditstatus", S), ("auditstatusdate", D),
        ("package", S), ("band", S), ("tenure", I), ("price", MONEY),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
