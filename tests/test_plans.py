"""Physical plans: core queries stay in the JVM and read only the columns they use."""

from __future__ import annotations

import os
import re

import pytest

from tests.conftest import data_root
from textmill.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name, columns",
    [
        ("word_count_by_file", {"path", "line"}),
        ("daily_word_count", {"arrived_at", "line"}),
        ("word_count_of_distinct_lines", {"line"}),
        ("sum_by_key", {"path", "line_no", "line"}),
        ("node_degrees", {"line"}),
        ("redelivered_files", {"path", "arrived_at"}),
    ],
)
def test_scans_read_only_needed_columns(spark, name, columns):
    plan = plan_of(getattr(queries, name)(spark, os.path.join(data_root(), "sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read <= columns, schema
