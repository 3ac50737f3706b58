"""Column expressions shared by the operators."""

import datetime as _dt

from pyspark.sql import Column as _Column
from pyspark.sql import functions as _F


def ntz_literal(value: _dt.datetime) -> _Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone setting."""
    return _F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
