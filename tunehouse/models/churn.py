"""Churn prediction for recently active users, using logistic regression on their recent activity."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.session import materialize_with_metrics

# Activity features per user and period. `age` is the number of days from an event's log date to the end of its period.
FEATURES = {
    "silent_days": "sqrt(min(age))",
    "active_days": "ln(bit_count(bit_or(shiftleft(1L, age))))",
    "events": "ln(count(*))",
    "paid_share": "count_if(level = 'paid') / count(*)",
    "error_share": "count_if(status >= 400) / count(*)",
}

_REGULARIZATION = 0.01

log = logging.getLogger(__name__)


def predict_churn_risk(
    events: DataFrame, as_of: date, period_days: int = 28
) -> DataFrame:
    """Predict the `risk` that each user active in the period before `as_of` has no events in the next period.

    The model is trained on earlier periods, whose labels are known by `as_of`. Later rows are used only for `churned`,
    the ground-truth label returned for evaluation. If the training data lacks either class, the risk falls back to the
    fraction of the period that has elapsed since the user was last active.
    """
    if not 1 <= period_days <= 64:
        raise ValueError("a period must have 1 to 64 days")
    days_to_cutoff = f"datediff(date'{as_of}', log_date) - 1"
    user_events = filter_not_null(events, "user_id").filter(
        f"log_date < date'{as_of + timedelta(period_days)}'"
    )
    # Periods are numbered backward: 0 ends at `as_of`, 1 precedes it and -1 is the prediction period.
    user_events = user_events.selectExpr(
        "*",
        f"floor(({days_to_cutoff}) / {period_days}) as period",
        f"pmod({days_to_cutoff}, {period_days}) as age",
    )
    churned_expr = "not lag(period) over (partition by user_id order by period) <=> period - 1 as churned"
    activity, label_counts = materialize_with_metrics(
        summarize(user_events, ["user_id", "period"], **FEATURES)
        .selectExpr("*", churned_expr)
        .filter("period >= 0"),
        "activity",
        left="count_if(period > 0 and churned)",
        stayed="count_if(period > 0 and not churned)",
    )
    has_both_classes = label_counts["left"] and label_counts["stayed"]
    if not has_both_classes:
        log.warning(
            "the history has only one outcome, so the risk follows from the days of silence alone"
        )
    risk_expr = (
        _fit_risk_expression(activity.filter("period > 0"))
        if has_both_classes
        else f"silent_days * silent_days / {period_days}"
    )
    return activity.filter("period = 0").selectExpr(
        "user_id", f"{risk_expr} as risk", "churned"
    )


def _fit_risk_expression(training_data: DataFrame) -> str:
    """Fit the model and return its prediction as a SQL expression."""
    labeled = training_data.selectExpr(*FEATURES, "double(churned) as label")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        labeled
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION
    ).fit(vectors)
    # Round away floating-point noise from the summation order across tasks, so identical inputs give identical risks.
    terms = [
        f"{weight:.6f}D * {name}"
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    ]
    return f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))"
