"""Runs of words that one document repeats very often."""

from __future__ import annotations

from starloom.llm import repeats


def test_a_run_is_wide_by_its_spans_not_its_contents(spark):
    rows = [(1, 0, i, 1, 7, 70 + (i == 0)) for i in range(30)] + [(1, 0, 50 + i, 1, 8, 80 + i) for i in range(3)]
    spans = spark.createDataFrame(rows, "doc_id long, text_id long, start long, windows long, run long, content long")
    found = {(r.run, r.open, r.wide) for r in repeats.mark_spans(spans, 10).collect()}
    assert found == {(7, True, True), (8, True, False)}
