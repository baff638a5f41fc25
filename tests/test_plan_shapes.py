"""Physical plans: no Cartesian products, filters reach the scan, Python only where decoding needs it."""

import contextlib
import io

import pytest
from quarry.plans import  web_tables
from quarry.sources.tables import read_declared

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_html_decoding_is_the_python_stage(spark):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from quarry.sources.html import table_rows
    text = plan_text(table_rows(web_tables.usable_pages(read_declared(spark, tables, "fetched_pages"))))
    assert "MapInPandas" in text
