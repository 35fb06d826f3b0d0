"""Document quality classifier: a sparse rule ensemble that uses only text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wanderlake.llm.corpus import sample_labelled_documents, row_struct
from wanderlake.llm.rules import RuleEnsemble, fit_rules
from wanderlake.llm.statistics import Statistics, text_statistics


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 0.02,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a classifier for `labels.quality` (0 or 1) on at most `max_examples` labelled documents.

    Only the sampled documents' statistics are collected to the driver. Null labels are ignored.
    With a single class the model predicts a constant score, and with no labels it predicts 0.5.
    """
    sample_df = sample_labelled_documents(
        docs, labels.select("doc_id", "quality"), max_examples, seed
    )
    features_df = sample_df.select(
        "doc_id", "quality", text_statistics().alias("statistics")
    )
    table = (
        features_df.select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: table[name].to_numpy() for name in Statistics._fields}
    return fit_rules(
        features, table["quality"].to_numpy() * 1.0, n_trees, depth, penalty, seed
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a quality `score` between 0 and 1 to every row, without a shuffle.

    The score depends only on the full text, so duplicate rows get the same score and other columns
    may be null. Null and empty texts are scored with all statistics set to 0. Empty input returns
    no rows.
    """
    features_df, score = _apply_model(docs.drop("score"), model)
    return features_df.select("row.*", score.alias("score"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the unmodified rows whose `score_quality` score is at least `threshold`."""
    features_df, score = _apply_model(docs, model)
    return features_df.filter(score >= threshold).select("row.*")


def _apply_model(docs: DataFrame, model: RuleEnsemble) -> tuple[DataFrame, Column]:
    features_df = docs.select(row_struct(), text_statistics().alias("statistics"))
    return features_df, model.compile(col("statistics"))
