"""Jobs over a folder of tables: each reads the tables it needs and composes operators.

Every job takes ``(spark, folder)`` where ``folder`` holds ``<table>.parquet`` files, and
returns a DataFrame. Jobs with a SQL statement of the same name beside them can be checked
against it in any SQL engine that has the same tables registered as views.
"""

from __future__ import annotations

import os


def query_sql(name: str) -> str:
    """The SQL text stored beside the jobs as ``<name>.sql``."""
    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
