"""Physical plans of the batch jobs: no Python evaluation, and no window
without a partition spec over an unbounded input."""

import inspect

import pytest

from talentlake.plans import audits, careers, events, forecasts, postings, reports, salaries, surveys

PYTHON_NODES = {"BatchEvalPythonExec", "ArrowEvalPythonExec", "MapInPandasExec", "FlatMapGroupsInPandasExec", "PythonMapInArrowExec"}
BOUNDED = {"TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec", "LocalTableScanExec"}


def _jobs():
    out = []
    for module in (audits, careers, events, forecasts, postings, reports, salaries, surveys):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "input_dir"]:
                out.append((f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn))
    return out


def _nodes(plan):
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.inputPlan())
        return
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _below(node):
    child = node.children().apply(0)
    while child.getClass().getSimpleName() in {"ProjectExec", "SortExec", "ShuffleExchangeExec", "InputAdapter", "WholeStageCodegenExec"}:
        child = child.children().apply(0)
    return child.getClass().getSimpleName()


JOBS = _jobs()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, small_dir, name, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan()
    kinds = []
    for node in _nodes(plan):
        kind = node.getClass().getSimpleName()
        kinds.append(kind)
        assert kind not in PYTHON_NODES, f"{name} evaluates Python in {kind}"
        if kind == "WindowExec" and node.partitionSpec().isEmpty():
            assert _below(node) in BOUNDED, f"{name} has an unpartitioned window over {_below(node)}"
    assert kinds
