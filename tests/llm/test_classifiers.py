"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import math
import re
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import struct
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    arrow_table,
    edge_case_rows,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sample_folder, collect_tuples
from wanderlake.llm import quality, queries, toxicity
from wanderlake.llm.lasso import SparseFeature, fit_lasso
from wanderlake.llm.rules import fit_rules, evaluate_rule
from wanderlake.llm.statistics import compute_statistics
from wanderlake.llm.word_lasso import BagOfWords, fit_word_lasso

QUALITY_COLUMNS = {"doc_id": pa.int64(), "quality": pa.int64()}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2_000, 30)) < 0.2
    labels = rng.random(2_000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    fit = fit_lasso(
        [SparseFeature(np.flatnonzero(column)) for column in features.T],
        labels * 1.0,
        25,
    )
    gradient = features.T @ (fit.probabilities - labels)
    assert np.flatnonzero(fit.weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-25, 25], abs=0.3)
    assert np.abs(gradient[2:]).max() <= 25


def test_rules_learn_conjunction_and_compiled_scores_match(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(1_500) for name in "abcd"}
    labels = (features["a"] > 0.6) & (features["b"] <= 0.5)
    model = fit_rules(features, labels * 1.0, n_trees=30, depth=3, penalty=0.05, seed=0)
    margins = model.intercept + sum(
        w * evaluate_rule(rule, features) for rule, w in model.weights.items()
    )
    assert ((margins > 0) == labels).mean() > 0.99
    assert len(model.weights) < 25
    assert " and " in str(model)

    features_df = spark.createDataFrame(pa.table(features))
    scores = features_df.select(model.compile(struct("*")))
    assert [row[0] for row in scores.collect()] == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_computes_statistics_for_short_text():
    stats = compute_statistics("Go go go!\n\nÉté 42 #\n")
    assert (stats.n_words, stats.words_per_line, stats.finished_line_share) == (
        6,
        3,
        0.5,
    )
    assert (stats.upper_case_share, stats.digit_share, stats.symbol_share) == (
        0.1,
        0.1,
        0.1,
    )
    assert not any(compute_statistics(""))


def test_predicts_quality_for_held_out_documents(spark):
    labels = dict(sample_rows(sample_folder("sf0.1"), "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_folder("sf0.1")).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.95


def test_held_out_labels_do_not_leak_into_quality_model(spark, tmp_path):
    sf_dir = sample_folder("sf0.01")
    labels = sample_rows(sf_dir, "labels", "doc_id", "quality")
    flipped = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels]
    pq.write_table(arrow_table(flipped, **QUALITY_COLUMNS), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sf_dir}/documents.parquet")
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, sf_dir
    )


def test_quality_handles_edge_cases_and_conflicting_columns(spark):
    # Synthetic text, deliberately corrupted.
    rows = [
        (n, generate_text(n) if n % 3 else generate_text(n).replace(" ", "$$$ "))
        for n in range(90)
    ]
    labels = table(
        spark,
        [(n, int(n % 3 > 0)) for n in range(60)] + [(9001, None)],
        **QUALITY_COLUMNS,
    )
    docs = with_conflicting_columns(table(spark, rows + edge_case_rows()))
    model = quality.fit_quality(docs, labels)

    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    filtered = quality.filter_by_quality(docs, model, 0.7)
    assert filtered.columns == docs.columns
    assert get_executed_plan(filtered).count("ArrowEvalPython") == 1
    assert {r.doc_id for r in filtered.collect()} & set(range(90)) == {
        n for n in range(90) if n % 3
    }


def test_scores_default_to_one_half_without_labels(spark):
    docs = table(spark, [(1, "text")])
    empty_docs = table(spark, [])
    labels = table(spark, [], **QUALITY_COLUMNS)
    model = quality.fit_quality(empty_docs, labels)
    chain = toxicity.fit_classifier_chain(
        toxicity.sample_toxicity_examples(empty_docs, labels), ["quality"]
    )
    for score_fn, fitted_model in (
        (quality.score_quality, model),
        (toxicity.score_toxicity, chain),
    ):
        assert collect_tuples(score_fn(docs, fitted_model)) == [(1, "text", 0.5)]
        assert collect_tuples(score_fn(empty_docs, fitted_model)) == []


def test_predicts_toxicity_for_held_out_documents(spark):
    labels = dict(sample_rows(sample_folder("sf0.1"), "labels", "doc_id", "toxic"))
    rows = (
        queries.toxicity_scores(spark, sample_folder("sf0.1"))
        .filter("held_out")
        .collect()
    )
    for label, min_recall in ((1, 0.85), (0, 0.99)):
        predictions = [row.toxic for row in rows if labels.get(row.doc_id) == label]
        assert predictions.count(label) / len(predictions) > min_recall
    for name in queries.TOXICITY_CATEGORIES:
        assert (
            min(scores := [row[f"{name}_score"] for row in rows]) < 0.1
            and max(scores) > 0.9
        )


def test_benign_context_word_lowers_toxicity_score(spark):
    # The threat and its benign variant are synthetic test data.
    texts = (
        ["shoot you"] * 2
        + ["shoot photo you"] * 18
        + [generate_text(n, 5) for n in range(80)]
    )
    docs = table(spark, enumerate(texts * 20))
    labels = docs.selectExpr("doc_id", "int(text = 'shoot you') AS toxic")
    examples = toxicity.cluster_into_categories(
        toxicity.sample_toxicity_examples(docs, labels), "toxic", "ab"
    )
    chain = toxicity.fit_classifier_chain(examples, ["a", "b", "toxic"])
    assert [model.category for model in chain] == ["a", "toxic"]
    scores = dict(
        collect_tuples(
            toxicity.score_toxicity(docs, chain).select("text", "toxic_score")
        )
    )
    assert scores["shoot you"] > 0.5 > 0.05 > scores["shoot photo you"]


def test_word_lasso_is_optimal_over_full_vocabulary():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 2_000)) < 0.02
    labels = rng.random(3_000) < 1 / (
        1 + np.exp(features[:, :300] @ rng.normal(0, 2, 300))
    )
    fit = fit_word_lasso(
        BagOfWords(*np.nonzero(features), *features.shape), [], labels * 1.0, 6
    )
    gradient = features.T @ (fit.probabilities - labels)
    assert 100 < len(fit.words) < 600 and np.abs(gradient).max() < 6.4
    assert gradient[fit.words] == pytest.approx(-6 * np.sign(fit.weights), abs=0.4)


def test_sample_stops_at_row_or_word_limit_without_truncating_documents(spark):
    docs = table(spark, [(n, "a b c d e") for n in range(50)])
    labels = docs.selectExpr("doc_id", "0 AS toxic")
    for limits, n_rows in (((20, 1_000), 20), ((20, 32), 7)):
        bags = toxicity.sample_toxicity_examples(docs, labels, *limits).bags
        assert (bags.n_rows, len(bags.words)) == (n_rows, 5 * n_rows)


def test_quality_scores_match_brute_force_rule_evaluation(spark):
    sf_dir = sample_folder("sf0.01")
    model = queries.quality_model(spark, sf_dir)
    scores = dict(
        collect_tuples(queries.quality_scores(spark, sf_dir).select("doc_id", "score"))
    )
    for doc_id, text in sample_rows(sf_dir, "documents", "doc_id", "text"):
        stats = compute_statistics(text)._asdict()
        margin = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            )
        )
        assert scores[doc_id] == pytest.approx(1 / (1 + math.exp(-margin)))


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # The toxic words are synthetic. Each appears in three examples.
    examples = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "int(id < 6300) AS toxic",
        "if(id < 6300, concat('b', id % 2100), 'hello') AS text",
    )
    examples = toxicity.sample_toxicity_examples(examples, examples.drop("text"))
    docs = table(spark, [(-1, "hello"), *((n, f"b{n}") for n in range(2_100))])
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_classifier_chain(examples, ["toxic"])
    )
    flagged_ids = {row.doc_id for row in scored.collect() if row.toxic_score > 0.5}
    assert len(flagged_ids) == 2_100 and -1 not in flagged_ids


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = np.arange(200) % 2 * 1.0
    unique_words = BagOfWords(np.arange(200), np.arange(200), 200, 200)
    assert (
        np.abs(
            fit_word_lasso(unique_words, [], labels, 0.01).probabilities - labels
        ).max()
        < 0.1
    )
    predictions = toxicity.predict_out_of_fold(
        unique_words, [], labels, 0.01, np.arange(200) // 50
    )
    assert predictions == pytest.approx(0.5, abs=0.02)


def test_classifier_chain_uses_earlier_scores_and_handles_edge_cases(spark):
    # The toxic words are synthetic. Simulate label noise: 20% of toxic texts are labelled clean.
    rng, rows, label_rows = Random(0), [], []
    for n in range(2_000):
        rude, grim = n % 5 == 0, n % 5 == 1
        toxic_suffix = (
            f" Blorg{rng.randrange(12)}!" * rude + f" zap{rng.randrange(12)}" * grim
        )
        rows.append((n, generate_text(n % 7, 30) + toxic_suffix))
        label_rows.append(
            (n, int(rude), int(grim), int(bool(toxic_suffix) and rng.random() < 0.8))
        )
    categories = ["rude", "grim", "toxic"]
    labels = table(
        spark, label_rows[:1_500], **dict.fromkeys(["doc_id", *categories], pa.int64())
    )
    docs = with_conflicting_columns(
        table(
            spark,
            [*rows, *edge_case_rows(), (7_000, generate_text(0, 30_000) + " BLORG1")],
        )
    )
    chain = toxicity.fit_classifier_chain(
        toxicity.sample_toxicity_examples(docs, labels), categories
    )
    assert min(chain[2].earlier_weights.values()) > 1

    scored = toxicity.score_toxicity(docs, chain).collect()
    assert len(scored) == docs.count()
    toxic_ids = {7_000, *(n for n, rude, grim, _ in label_rows if rude or grim)}
    assert {row.doc_id for row in scored if row.toxic_score > 0.5} == toxic_ids
    for row in scored:
        words = re.findall(r"[^\W_]+", (row.text or "").lower())
        hashes = {
            xxh64_intdigest(w[:n], 42)
            for w in words
            for n in (None, *toxicity.STEM_LENGTHS)
        }
        scores = {}
        for model in chain:
            margin = model.intercept + sum(
                w * scores[n] for n, w in model.earlier_weights.items()
            )
            weights = zip(model.words.tolist(), model.weights)
            margin += sum(
                weight for word_hash, weight in weights if word_hash % 2**64 in hashes
            )
            scores[model.category] = 1 / (1 + math.exp(-margin))
        assert [row[f"{name}_score"] for name in categories] == pytest.approx(
            list(scores.values())
        )
