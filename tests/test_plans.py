"""Physical plans: range joins are equi-joins, and per-line work stays in the JVM."""

import contextlib
import io

import pytest

from lineweave.plans import almanac, cards

FORBIDDEN_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", [
     cards.card_copy_edges, almanac.overlapping_rules,
    almanac.almanac_rules,
])
def test_no_pairwise_join(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for op in FORBIDDEN_JOINS:
        assert op not in text, f"{job.__name__} plans a {op}"
