"""Predict repeat purchases from a new customer's first-day orders."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from roaslake.estimates.regression import LinearModel
from roaslake.frames import materialize
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.customers import customer_days, filter_dated_customer_orders

REPEAT_WINDOW_DAYS = 90

# Features from a customer's first day. The amount is rounded so that there are at most a few
# thousand distinct feature vectors, regardless of the number of customers.
_FEATURES = {
    "log_amount": "round(ln(1 + greatest(amount, 0)), 1)",
    "paid_nothing": "double(greatest(amount, 0) = 0)",
    "used_code": "double(codes > 0)",
    "further_orders": "double(least(orders - 1, 2))",
}


def predict_repeat_purchases(
    orders: DataFrame, first_scored_day: date, window_days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Predict ``repeat_probability`` for customers first seen on or after ``first_scored_day``.

    ``repeated`` is the observed label: whether they ordered again 1 to ``window_days`` days after
    their first order. The model is a logistic regression trained on customers first seen earlier.
    """
    daily_totals = customer_days(
        filter_dated_customer_orders(orders),
        orders="count(*)",
        amount="sum(order_value_eur)",
        codes="count(discount_code)",
    )
    next_order_date = (
        "lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)"
    )
    repeated = f"(datediff({next_order_date}, order_date) <= {window_days}) IS TRUE"
    customers = materialize(
        daily_totals.select("*", *named_columns(repeated=repeated))
        .filter("order_date = first_order_date")
        .select(
            "customer_id", "first_order_date", "repeated", *named_columns(**_FEATURES)
        )
    )
    is_training = f"first_order_date < {literal(first_scored_day)}"
    log_odds = _fit_repeat_model(customers.filter(is_training)).prediction
    return customers.filter(f"NOT {is_training}").select(
        "customer_id",
        "first_order_date",
        "repeated",
        *named_columns(repeat_probability=f"1 / (1 + exp(-{log_odds}))"),
    )


def _fit_repeat_model(customers: DataFrame) -> LinearModel:
    """Fit on sorted, count-weighted feature vectors for cheap iterations and deterministic results."""
    features_expr = f"array({', '.join(_FEATURES)})"
    weighted_samples = materialize(
        customers.groupBy(
            *named_columns(profile=features_expr, label="double(repeated)")
        )
        .agg(*named_columns(customers="count(*)"))
        .repartition(1)
        .sortWithinPartitions("profile", "label")
    )
    class_counts = {
        row.label: row[1]
        for row in weighted_samples.groupBy("label").sum("customers").collect()
    }
    if len(class_counts) < 2:
        return LinearModel(
            math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)),
            weights={},
        )

    estimator = LogisticRegression(weightCol="customers", regParam=1e-4, tol=1e-5)
    model = estimator.fit(
        weighted_samples.withColumn("features", array_to_vector("profile"))
    )
    weights = dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
    return LinearModel(model.intercept, weights)
