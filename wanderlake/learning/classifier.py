"""Logistic regression with a fallback for empty or single-class training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from wanderlake.sources.scratch import materialize


def with_probability(
    df: DataFrame, train_df: DataFrame, regularisation: float, max_iter: int = 25
) -> DataFrame:
    """Add the predicted `probability` of label 1 for each row's `features`.

    `train_df` must have `features`, a `label` of 0 or 1, and a `weight`. If either class is
    missing, every row gets the Laplace-smoothed positive rate.
    """
    train_df = materialize(train_df.select("features", "label", "weight"), "examples")
    n_examples, n_positive = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        return df.withColumn("probability", lit((n_positive + 1) / (n_examples + 2)))
    estimator = LogisticRegression(
        weightCol="weight", regParam=regularisation, maxIter=max_iter, tol=1e-4
    )
    scored_df = estimator.fit(train_df).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
