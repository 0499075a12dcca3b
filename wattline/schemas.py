"""Building ``StructType`` schemas from short ``name TYPE`` lists without a session."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(DECIMAL\((\d+),(\d+)\)|\w+)\s*(?:,|$)")


def schema(spec: str) -> T.StructType:
    """``"a STRING, b DECIMAL(18,6)"`` to a nullable ``StructType``."""
    fields = []
    for m in _FIELD.finditer(spec):
        name, type_name, precision, scale = m.groups()
        dtype = T.DecimalType(int(precision), int(scale)) if precision else _SIMPLE[type_name.upper()]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)
