"""Topic modelling and sentiment analysis, trained on the reviews alone.

Reviews are too short for document topic models, so topics are clusters of co-occurring words.
Word embeddings are randomly initialised, smoothed for a few iterations towards words with positive
pointwise mutual information (PMI), and then clustered. Every step runs on DataFrames over the full
vocabulary. Words that co-occur evenly with all others simply get a low weight.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    max_by,
    octet_length,
    posexplode,
    signum,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wanderlake.functions.text import NEGATIONS, fold, words
from wanderlake.operators.ranking import top_per_group
from wanderlake.operators.skew import salted_join
from wanderlake.session import session_settings
from wanderlake.sources.scratch import materialize

# Seed sentiment lexicon. Other sentiment words are learnt from co-occurrence with these.
POSITIVE_WORDS = (
    "affordable amazing beautiful calm cheap clean excellent fast fresh friendly fun good great "
    "helpful lively lovely nice pleasant quiet relaxed reliable safe sunny tasty"
).split()
NEGATIVE_WORDS = (
    "awful bad boring crowded dangerous dirty dull expensive harsh loud noisy overpriced polluted "
    "poor rude slow terrible unfriendly unreliable unsafe"
).split()

_CONTEXT_WINDOW = 4
_SMOOTHING_STEPS = 4
_AXES = [f"axis_{n}" for n in range(32)]
_LABEL_WORDS = 6
_TRACE = 1e-3

# A word is assigned a polarity when it is at least this many standard errors from neutral.
_SIGNIFICANCE = 4.0

# Limits on the broadcast vocabulary of frequent words: number of words and bytes per word.
_MAX_COMMON_WORDS = 200_000
_MAX_COMMON_WORD_BYTES = 64

# At about two bytes per word on disk, a default-sized split is too large to aggregate in memory.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


def tokenise_sentences(reviews: DataFrame) -> DataFrame:
    """Tokenise sentences, drop stop words, and count (`n`) by `id_city`, `terms` and `negated`."""
    sentence = explode(split(fold("description"), r"[.!?;。！？\n]+")).alias("sentence")
    sentences = reviews.select("id_city", sentence).filter("sentence <> ''")
    tokens = sentences.withColumn("words", words("sentence"))
    remover = StopWordsRemover(inputCol="words", outputCol="terms", caseSensitive=True)
    negated = arrays_overlap("words", lit(NEGATIONS)).alias("negated")
    grouped = remover.transform(tokens).groupBy("id_city", "terms", negated)
    return grouped.agg(count("*").alias("n"))


def _compute_pmi(tokenised: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (`term`, `other`) pairs with count `n` and positive PMI `lift`, and the vocabulary.

    Every term is also paired with itself, so that none is dropped.
    """
    phrases = tokenised.groupBy("terms").agg(F.sum("n").alias("n"))
    start = greatest(col("index") - _CONTEXT_WINDOW, lit(0))
    context = F.slice("terms", start + 1, col("index") - start + _CONTEXT_WINDOW + 1)
    pairs = (
        phrases.select("*", posexplode("terms").alias("index", "term"))
        .select("term", explode(context).alias("other"), "n")
        .groupBy("term", "other")
        .agg(F.sum("n").alias("n"))
    )
    pairs = materialize(pairs, "word-pairs")
    n_cooccurrences = F.expr("double(sum(if(term = other, 0, n))) AS n_met")
    terms = materialize(
        pairs.groupBy("term").agg(count("*").alias("n_rows"), n_cooccurrences), "words"
    )
    for side in ("term", "other"):
        totals = terms.toDF(side, "n_rows", f"{side}_met")
        pairs = salted_join(pairs, totals, [side], ["term", "other"]).drop("n_rows")
    expected_count = (
        col("term_met") * col("other_met") / (terms.agg(F.sum("n_met")).first()[0] or 1)
    )
    positive_pmi = log(greatest(try_divide("n", expected_count), lit(1.0)))
    lift = (
        when(col("term") == col("other"), _TRACE).otherwise(positive_pmi).alias("lift")
    )
    return (
        materialize(
            pairs.select("term", "other", "n", lift).filter("lift > 0"), "links"
        ),
        terms,
    )


def fit_word_topics(tokenised: DataFrame, n_topics: int) -> DataFrame:
    """Cluster every `term` in the output of `tokenise_sentences` into a `topic`, numbered from 1.

    `specificity` is near 0 for generic words, and `weight` scales it by the co-occurrence count.
    """
    pmi, terms = _compute_pmi(tokenised)
    initial_coords = (
        (xxhash64(lit(axis), "term") / 2.0**63).alias(axis) for axis in _AXES
    )
    vectors = terms.select("term", "n_rows", *initial_coords)
    weighted_means = [
        F.expr(f"sum(lift * {axis}) / sum(lift) AS {axis}") for axis in _AXES
    ]
    gain = F.expr("sum(if(term = other, 1, n) * lift) AS gain")
    # Give self-loops half the weight, or words that only co-occur with each other would oscillate.
    term_totals = pmi.groupBy("term").agg(F.expr("sum(lift) AS lift"), gain)
    edges = pmi.drop("n").union(term_totals.select("term", "term", "lift"))
    for _ in range(_SMOOTHING_STEPS):
        messages = salted_join(
            edges, vectors.withColumnRenamed("term", "other"), ["other"], ["term"]
        )
        smoothed = messages.groupBy("term").agg(
            count("*").alias("n_rows"), *weighted_means
        )
        vectors = materialize(smoothed, "word-vectors")

    norm = F.expr(f"sqrt({' + '.join(f'{axis} * {axis}' for axis in _AXES)})")
    unit_vector = array(*(F.round(col(axis) / col("length"), 3) for axis in _AXES))
    points = vectors.withColumn("length", norm).select(
        "term", array_to_vector(unit_vector)
    )
    points = points.toDF("term", "at").join(term_totals, "term").join(terms, "term")
    specificity = F.expr("pow(gain / (n_met + 1), 2)")
    metrics = {"specificity": specificity, "weight": specificity * (col("n_met") + 1)}
    points = materialize(points.withColumns(metrics), "word-points")
    if (k := min(n_topics, points.select("at").distinct().count())) < 2:
        return points.withColumn("topic", lit(1)).drop("at")
    kmeans = KMeans(featuresCol="at", weightCol="weight", k=k, initSteps=k, seed=0)
    clustered = (
        kmeans.fit(points).transform(points).withColumn("topic", col("prediction") + 1)
    )
    return materialize(clustered.drop("at", "prediction"), "word-topics")


def assign_topics(tokenised: DataFrame, topics: DataFrame) -> DataFrame:
    """Assign each sentence the `topic` with the highest total term weight, dropping empty ones.

    Sentences with only common words are assigned map-side. Only those with a rarer word are
    shuffled to join the full vocabulary. In both cases, ties go to the higher topic number.
    """
    short_terms = topics.filter(octet_length("term") <= _MAX_COMMON_WORD_BYTES)
    common_terms = short_terms.orderBy(desc("n_met"), "term").limit(_MAX_COMMON_WORDS)
    common_terms = common_terms.select("term", "topic", "specificity").collect()
    lookup = {term: (topic, specificity) for term, topic, specificity in common_terms}
    assigned = _assign_map_side(tokenised.filter("size(terms) > 0"), lookup)
    if len(lookup) == topics.count():
        return assigned.dropna(subset="topic")
    unassigned = assigned.filter("topic IS NULL").drop("topic")
    return assigned.dropna(subset="topic").union(_assign_by_join(unassigned, topics))


def _assign_map_side(
    tokenised: DataFrame, lookup: dict[str, tuple[int, float]]
) -> DataFrame:
    """Add `topic` from a broadcast term -> (topic, weight) lookup; null if any term is missing."""
    broadcast_lookup = tokenised.sparkSession.sparkContext.broadcast(lookup)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms = batch["terms"].flatten().dictionary_encode()
            # Topic 0 is a sentinel for out-of-vocabulary terms.
            entries = [
                broadcast_lookup.value.get(term, (0, 0.0))
                for term in terms.dictionary.to_pylist()
            ]
            topic, weight = np.array(entries)[terms.indices.to_numpy()].T
            n_cols = int(topic.max()) + 1
            rows = np.repeat(
                np.arange(len(batch)), batch["terms"].value_lengths().to_numpy()
            )
            bins = rows * n_cols + topic.astype(int)
            n_bins = len(batch) * n_cols
            has_topic = np.bincount(bins, minlength=n_bins).reshape(-1, n_cols) > 0
            scores = np.bincount(bins, weight, n_bins).reshape(-1, n_cols)
            best_topic = (
                n_cols
                - 1
                - np.where(has_topic, scores, -np.inf)[:, ::-1].argmax(axis=1)
            )
            yield batch.append_column(
                "topic", pa.array(best_topic, pa.int32(), mask=has_topic[:, 0])
            )

    return tokenised.mapInArrow(
        assign, StructType([*tokenised.schema]).add("topic", "integer")
    )


def _assign_by_join(tokenised: DataFrame, topics: DataFrame) -> DataFrame:
    sentence_keys = tokenised.columns
    terms = tokenised.withColumn("term", explode("terms"))
    scores = salted_join(terms, topics, ["term"], ["id_city", "terms"]).groupBy(
        *sentence_keys, "topic"
    )
    scores = scores.agg(F.sum("specificity").alias("weight"))
    best_topic = max_by("topic", struct("weight", "topic")).alias("topic")
    return scores.groupBy(*sentence_keys).agg(best_topic)


def get_top_terms(
    terms: DataFrame, keys: list[str], weight: Column, output_col: str
) -> DataFrame:
    """Return the highest-weighted `term`s per `keys` as a comma-separated `output_col`."""
    top_terms = top_per_group(terms, keys, [weight.desc(), "term"], _LABEL_WORDS)
    sorted_terms = sort_array(collect_list(struct("position", "term")))["term"]
    return top_terms.groupBy(keys).agg(array_join(sorted_terms, ", ").alias(output_col))


def score_topic_sentiment(assigned: DataFrame, topics: DataFrame) -> DataFrame:
    """Return `n_sentences`, `city_words` and sentiment (`mood`, -1 to 1) per `id_city` and `topic`.

    A word outside the seed lexicon is assigned a polarity if it is significantly more frequent in
    cities where the seed words for the same topic tend towards that polarity.
    """
    group_keys = ["id_city", "topic"]
    seed_polarity = when(col("term").isin(POSITIVE_WORDS), 1).when(
        col("term").isin(NEGATIVE_WORDS), -1
    )
    term_counts = (
        assigned.select(
            *group_keys, "negated", "n", posexplode("terms").alias("index", "term")
        )
        .groupBy(*group_keys, "term")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(if(negated, -n, n)) AS net"),
            F.expr("sum(if(index = 0, n, 0)) AS n_sentences"),
        )
    )
    totals = (F.expr(f"sum({expr})") for expr in ("net * seed", "n * abs(seed)"))
    seed_sentiment = try_divide(
        *(total.over(Window.partitionBy(group_keys)) for total in totals)
    )
    with session_settings(assigned.sparkSession, _SMALL_PARTITION_CONF):
        term_counts = term_counts.withColumn("seed", seed_polarity).withColumn(
            "mood", seed_sentiment
        )
        term_counts = materialize(term_counts, "word-usage")

    # These sums give each word's deviation from its topic's mean sentiment without a second pass.
    sum_exprs = ("n", "net", "n * mood", "net * mood", "n * mood * mood")
    term_stats = (
        term_counts.filter("seed IS NULL AND mood IS NOT NULL")
        .groupBy("topic", "term")
        .agg(
            *(
                F.expr(f"sum({expr}) AS {expr.replace(' * ', '_')}")
                for expr in sum_exprs
            )
        )
    )
    term_stats = materialize(term_stats, "word-moods")
    topic_means = term_stats.groupBy("topic").agg(
        F.expr("sum(n_mood) / sum(n) AS usual")
    )
    deviation = "net_mood - usual * net"
    sum_squares = "n_mood_mood - 2 * usual * n_mood + usual * usual * n"
    learnt_lexicon = (
        term_stats.join(broadcast(topic_means), "topic")
        .groupBy("term")
        .agg(F.expr(f"sum({deviation}) / sqrt(sum({sum_squares}) + 1) AS evidence"))
        .filter(F.abs("evidence") >= _SIGNIFICANCE)
    )
    term_specificity = topics.select("term", "n_rows", "specificity")
    weighted_terms = salted_join(term_counts, term_specificity, ["term"], ["id_city"])
    return (
        term_counts.join(materialize(learnt_lexicon, "opinion-words"), "term", "left")
        .withColumn("side", coalesce("seed", signum("evidence")))
        .groupBy(group_keys)
        .agg(
            F.sum("n_sentences").alias("n_sentences"),
            F.expr("sum(net * side) / sum(n * abs(side)) AS mood"),
        )
        .join(
            get_top_terms(
                weighted_terms, group_keys, F.expr("n * specificity"), "city_words"
            ),
            group_keys,
        )
    )
