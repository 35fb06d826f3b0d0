"""Multi-label toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each model in the chain is a sparse logistic regression over a text's words and the probabilities
predicted by the upstream models. Training uses out-of-fold probabilities, so upstream models are
weighted by how well they perform on held-out text. Words are represented by 64-bit hashes, and the
lasso selects features from the full vocabulary of the labelled sample.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    flatten,
    lit,
    size,
    substring,
    transform,
    xxhash64,
)

from wanderlake.llm.corpus import sample_labelled_documents, tokenise_text, row_struct
from wanderlake.llm.lasso import probability
from wanderlake.llm.steps import save
from wanderlake.llm.word_lasso import BagOfWords, WordLassoFit, fit_word_lasso

STEM_LENGTHS = (5, 7)

_CLUSTERING_STEPS = 15
_CLUSTERING_RESTARTS = 4


class CategoryModel(NamedTuple):
    """Logistic model for one category, with weights for hashed `words` and upstream predictions."""

    category: str
    intercept: float
    words: np.ndarray
    weights: np.ndarray
    earlier_weights: Mapping[str, float]


class LabelledExamples(NamedTuple):
    """A labelled sample: its hashed `vocabulary`, each example's words, and the 0/1 `labels`."""

    vocabulary: np.ndarray
    bags: BagOfWords
    labels: Mapping[str, np.ndarray]


def hashed_words() -> Column:
    """Return distinct hashes of the text's words and their prefix stems, which group word forms."""

    def hash_word_and_stems(word: Column) -> Column:
        stems = (substring(word, 1, stem_length) for stem_length in STEM_LENGTHS)
        return array(*map(xxhash64, (word, *stems)))

    return array_distinct(flatten(transform(tokenise_text(), hash_word_and_stems)))


def sample_toxicity_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_words: int = 5_000_000,
    seed: int = 0,
) -> LabelledExamples:
    """Sample whole labelled documents by a hash of their ids.

    Sampling stops at `max_examples`, or after the document that brings the cumulative
    `hashed_words` count to `max_words`.
    """
    sample = sample_labelled_documents(docs, labels, max_examples, seed)
    sample_hash = xxhash64(lit(seed), "doc_id")
    sample = save(
        sample.withColumns({"words": hashed_words(), "lot": sample_hash}).drop("text"),
        "examples",
    )
    sizes = sample.select("lot", size("words").alias("size")).toArrow().sort_by("lot")
    cutoff_index = sizes["size"].to_numpy().cumsum().searchsorted(max_words)
    if cutoff_index < len(sizes):
        sample = sample.filter(col("lot") <= sizes["lot"][cutoff_index].as_py())

    table = sample.toArrow().sort_by("doc_id")
    word_lists = table["words"].combine_chunks()
    words = word_lists.flatten().dictionary_encode()
    rows = word_lists.value_parent_indices().cast(pa.int32())
    bags = BagOfWords(
        rows.to_numpy(), words.indices.to_numpy(), len(table), len(words.dictionary)
    )
    label_arrays = {
        name: table[name].to_numpy() * 1.0
        for name in labels.columns
        if name != "doc_id"
    }
    return LabelledExamples(words.dictionary.to_numpy(), bags, label_arrays)


def cluster_into_categories(
    examples: LabelledExamples,
    parent_label: str,
    categories: Sequence[str],
    seed: int = 0,
) -> LabelledExamples:
    """Derive category labels by clustering, for data annotated only with `parent_label`.

    Positive examples are clustered with spherical k-means, and `categories` are assigned in
    descending order of cluster size. Words are weighted by how specific they are to the positive
    class, so topic and language do not drive the clustering.
    """
    (rows, words, n_rows, n_words), positive = (
        examples.bags,
        examples.labels[parent_label],
    )
    positive_mask = positive[rows] > 0
    positive_counts, total_counts = (
        np.bincount(subset, minlength=n_words)
        for subset in (words[positive_mask], words)
    )
    positive_rates = positive_counts / (total_counts + 2)
    rows, values = rows[positive_mask], positive_rates[words[positive_mask]] ** 4
    unique_words, words = np.unique(words[positive_mask], return_inverse=True)
    values /= np.sqrt(np.bincount(rows, values**2))[rows]

    def compute_cosine_similarity(members: np.ndarray) -> np.ndarray:
        centroid = np.bincount(words, values * members[rows], len(unique_words))
        return np.bincount(rows, values * centroid[words], n_rows) / (
            np.linalg.norm(centroid) or 1
        )

    rng, runs = np.random.default_rng(seed), []
    for _ in range(_CLUSTERING_RESTARTS):
        clusters = rng.integers(len(categories), size=n_rows)
        for _ in range(_CLUSTERING_STEPS):
            similarities = np.stack(
                [
                    compute_cosine_similarity(clusters == i)
                    for i in range(len(categories))
                ]
            )
            clusters = similarities.argmax(axis=0)
        runs.append((similarities.max(axis=0).sum(), clusters))
    _, clusters = max(runs, key=lambda run: run[0])
    category_labels = sorted(
        (positive * (clusters == i) for i in range(len(categories))),
        key=sum,
        reverse=True,
    )
    return examples._replace(
        labels={**examples.labels, **dict(zip(categories, category_labels))}
    )


def fit_classifier_chain(
    examples: LabelledExamples,
    categories: Sequence[str],
    n_folds: int = 4,
    penalty: float = 0.012,
) -> list[CategoryModel]:
    """Fit one model per label in `categories`, in that order.

    `penalty` is scaled by the square root of the sample size. All models but the last train on
    augmented data: each full example plus two random halves of its words, so that words which
    always co-occur also become predictive on their own. The last model trains on full examples
    only, to calibrate the upstream predictions. A category with no positive examples is skipped
    unless it is the last, in which case it scores near 0, or 0.5 if the sample is empty.
    """
    (rows, words, n_rows, n_words), rng = examples.bags, np.random.default_rng(0)
    half_rows = rows + n_rows * rng.integers(1, 3, len(rows), np.int32)
    augmented = BagOfWords(
        np.concatenate([rows, half_rows]), np.tile(words, 2), 3 * n_rows, n_words
    )
    # A half may lack the words that made its example positive. This indicator feature absorbs that
    # label noise, which would otherwise inflate the weights of the remaining words.
    is_half = (np.arange(augmented.n_rows) >= n_rows) * 1.0
    folds = np.tile(rng.permutation(n_rows) % n_folds, 3)
    scaled_penalty = penalty * n_rows**0.5
    chain, oof_predictions = [], {}

    def append_model(category: str, fit: WordLassoFit) -> None:
        intercept, *dense_weights = fit.dense_weights.tolist()
        selected_words = examples.vocabulary[fit.words]
        chain.append(
            CategoryModel(
                category,
                intercept,
                selected_words,
                fit.weights,
                dict(zip(oof_predictions, dense_weights)),
            )
        )

    *upstream_categories, final_category = categories
    for category in (
        name for name in upstream_categories if examples.labels[name].any()
    ):
        labels = np.tile(examples.labels[category], 3)
        fit_args = (
            augmented,
            [*oof_predictions.values(), is_half],
            labels,
            scaled_penalty,
        )
        append_model(category, fit_word_lasso(*fit_args))
        oof_predictions[category] = predict_out_of_fold(*fit_args, folds)
    full_example_predictions = [
        probabilities[:n_rows] for probabilities in oof_predictions.values()
    ]
    append_model(
        final_category,
        fit_word_lasso(
            examples.bags,
            full_example_predictions,
            examples.labels[final_category],
            scaled_penalty,
        ),
    )
    return chain


def predict_out_of_fold(
    bags: BagOfWords,
    dense_features: Sequence[np.ndarray],
    labels: np.ndarray,
    penalty: float,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability using a model trained on the other folds."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(folds):
        holdout_mask = folds == fold
        fit = fit_word_lasso(bags, dense_features, labels, penalty, ~holdout_mask)
        probabilities[holdout_mask] = fit.probabilities[holdout_mask]
    return probabilities


def score_toxicity(docs: DataFrame, chain: Sequence[CategoryModel]) -> DataFrame:
    """Add a `<category>_score` column in [0, 1] for each model in `chain`, without a shuffle.

    Scores depend on word presence in the full text, not word frequency, and duplicate rows get
    identical scores. Null and empty texts score the same as texts with no model vocabulary words.
    Other columns may be null, and empty input returns no rows.
    """
    vocabulary = np.unique(np.concatenate([model.words for model in chain]))
    weights = np.zeros((len(chain), len(vocabulary)))
    for model_weights, model in zip(weights, chain):
        model_weights[vocabulary.searchsorted(model.words)] = model.weights

    @arrow_udf("array<double>")
    def sum_word_weights(word_lists: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(word_lists.flatten(), pa.array(vocabulary))
        rows = np.arange(len(word_lists)).repeat(word_lists.value_lengths())[
            np.array(vocab_indices.is_valid())
        ]
        sums = [
            np.bincount(rows, model_weights[vocab_indices.drop_null()], len(word_lists))
            * 1.0
            for model_weights in weights
        ]
        return pa.array(list(np.transpose(sums)), pa.list_(pa.float64()))

    score_columns = {model.category: f"{model.category}_score" for model in chain}
    sums = sum_word_weights(hashed_words()).alias("sums")
    rows = docs.drop(*score_columns.values()).select(row_struct(), sums)
    for index, model in enumerate(chain):
        upstream_terms = (
            weight * col(score_columns[name])
            for name, weight in model.earlier_weights.items()
        )
        margin = sum(upstream_terms, model.intercept + col("sums")[index])
        rows = rows.withColumn(score_columns[model.category], probability(margin))
    return rows.select("row.*", *score_columns.values())
