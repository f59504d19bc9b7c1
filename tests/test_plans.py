"""Plan shapes: everything runs JVM-side, and first-row dedup is reduced map-side."""

import contextlib
import io

import pytest

from subscope.jobs import renewals
from subscope.plans.inputs import CustomerData

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "AggregateInPandas", "WindowInPandas")
def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["prices", "supplemental", "live", "renewals", "enriched"])
def test_no_python_in_clean_tables(spark, sf0001, name):
    plan = plan_text(getattr(CustomerData(spark, sf0001), name))
    assert not [n for n in PYTHON_NODES if n in plan], name


@pytest.mark.parametrize("name", ["live", "renewals"])
def test_dedup_is_reduced_before_the_shuffle(spark, sf0001, name):
    plan = plan_text(getattr(CustomerData(spark, sf0001), name))
    assert "WindowGroupLimit" in plan and "Partial" in plan, name
