"""Deterministic, size-bounded stratified sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunehouse.llm.columns import deterministic_uniform
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.skew import lookup
from tunehouse.session import materialize_with_metrics

# Downsample each label to this multiple of its budget before sorting, so no task has to process an entire class.
_OVERSAMPLING_FACTOR = 1.5


def sample_within_budget(
    examples: DataFrame, budget: int, cost: str = "1"
) -> DataFrame:
    """Sample distinct rows of `examples` for each `label`, in hash order, until its share of `budget` is used.

    The budget is split equally across labels, so rare labels are always represented. `cost` is a SQL expression for
    the cost of a row; only a label's last sampled row can exceed its budget. Rows containing nulls are excluded. The
    added `stands_for` column is the sampling weight: the label's total row count divided by its sampled row count.
    """
    feature_cols = [name for name in examples.columns if name != "label"]
    eligible = filter_not_null(examples, *examples.columns).withColumn(
        "draw", deterministic_uniform(*feature_cols)
    )
    label_stats = summarize(
        eligible,
        ["label"],
        population="count(*)",
        total=f"sum({cost})",
        first_draw="min(draw)",
    )
    label_stats, metrics = materialize_with_metrics(
        label_stats, "labels", labels="count(*)"
    )
    label_budget = budget / max(metrics["labels"], 1)

    candidates = lookup(eligible, label_stats, ["label"]).filter(
        f"draw * total <= {_OVERSAMPLING_FACTOR * label_budget} or draw = first_draw"
    )
    preceding_cost = (
        f"sum({cost}) over (partition by label order by draw) - ({cost}) as spent"
    )
    sample = (
        candidates.distinct()
        .selectExpr("*", preceding_cost)
        .filter(f"spent < {label_budget}")
    )
    return sample.selectExpr(
        *examples.columns,
        "population / count(*) over (partition by label) as stands_for",
    )
