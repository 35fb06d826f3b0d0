"""Test review search against brute-force BM25 scoring of every review for every query."""

import re
from collections import Counter, defaultdict
from math import log

from tests.store_model import fold_case_and_accents
from tests.support import assert_same_rows, read_rows, write_tables
from wanderlake.plans.search import EXAMPLE_SEARCHES, search_reviews


def brute_force_search(data_dir: str, queries) -> list[tuple]:
    names = {city["id"]: city["name"] for city in read_rows(data_dir, "cities")}
    documents = [
        (review["id_city"], Counter(tokens))
        for review in read_rows(data_dir, "reviews")
        if review["id_city"] in names
        if (
            tokens := re.findall(
                r"[^\W_²]+", fold_case_and_accents(review["description"] or "")
            )
        )
    ]
    avg_doc_len = sum(term_freq.total() for _, term_freq in documents) / len(documents)
    doc_freq = Counter(term for _, term_freq in documents for term in term_freq)
    n_reviews = Counter(city for city, _ in documents)
    scores = defaultdict(list)

    def bm25_score(term: str, term_freq: Counter) -> float:
        idf = log(1 + (len(documents) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * 2.2
            * term_freq[term]
            / (term_freq[term] + 0.3 + 0.9 * term_freq.total() / avg_doc_len)
        )

    for query in set(queries):
        query_terms = set(re.findall(r"[^\W_]+", fold_case_and_accents(query)))
        for city, term_freq in documents:
            if query_terms and query_terms <= term_freq.keys():
                scores[query, city].append(
                    sum(bm25_score(term, term_freq) for term in query_terms)
                )
    return [
        (q, c, names[c], len(hits), n_reviews[c], max(hits))
        for (q, c), hits in scores.items()
    ]


def test_example_queries_match_brute_force(spark, data_dir):
    expected = brute_force_search(data_dir, EXAMPLE_SEARCHES)
    assert expected
    assert_same_rows(search_reviews(spark, data_dir), expected)


def test_edge_case_reviews_and_queries(spark, tmp_path):
    texts = [
        "Café, CAFE: wifi!",
        "wifi² 5g",
        "fast_wifi",
        "fast_wifi",
        "Тихий",
        "...",
        "",
        None,
    ]
    reviews = [
        {"id_city": city, "description": text}
        for city in (1, 1, 2, 9)
        for text in texts
    ]
    reviews += [
        {"id_city": 9, "description": "orphan"},
        {"id_city": 2, "description": "cafe"},
    ]
    data_dir = write_tables(
        tmp_path, cities=[{"name": "Alder"}, {"name": "Élan"}], reviews=reviews
    )
    queries = [
        "cafe",
        "cafe",
        "wifi WIFI fast",
        "5G",
        "тихии",
        "orphan",
        "cafe tea",
        "it's",
        "?",
    ]
    expected = brute_force_search(data_dir, queries)
    assert len(expected) == 8
    assert_same_rows(search_reviews(spark, data_dir, queries), expected)


def test_empty_inputs_return_no_results(spark, tmp_path):
    assert search_reviews(spark, write_tables(tmp_path), []).isEmpty()
