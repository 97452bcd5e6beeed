import os

import pytest


def plan_nodes(df):
    """All nodes of the physical plan."""
    left = [df._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            node = node.inputPlan()
        yield node
        left += [node.children().apply(i) for i in range(node.children().size())]


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table of (doc_id, text) or (doc_id, text, source) rows, with a clashing extra column."""

    def build(rows):
        rows = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), "x") for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string")

    return build
