import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    query_documents,
    conflicting_columns_preserved,
    generate_text,
    collect_records,
    make_documents_with_duplicates,
)
from tickplay.llm import queries, queries_sql
from tickplay.llm.quality import (
    METRIC_COLUMNS,
    fit_beta_prior,
    evaluate_quality,
    measure,
    extract_host,
)


def test_query_metrics_match_reference_sql(spark, corpus_dir):
    expected = query_documents(corpus_dir, queries_sql.TEXT_MEASURES)
    actual = queries.quality_rules(spark, str(corpus_dir)).toArrow()
    assert_rows_equal(actual.select(expected.column_names), expected)
    assert all(row["kept"] != row["base_failed"] for row in actual.to_pylist())


def test_metrics_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    rows = [
        (1, f"{eight_words} x {eight_words} y"),
        (2, eight_words),
        (3, "z " * 8),
        (4, "z " * 9),
        (5, "é#\n \n \né#\né# \n<🙂> |"),
        (6, None),
    ]
    assert_rows_equal(
        measure(documents(spark, rows).coalesce(1)).select("doc_id", *METRIC_COLUMNS),
        [
            (1, 18, 18, 0, 0, 16),
            (2, 8, 8, 0, 0, 0),
            (3, 8, 8, 0, 0, 0),
            (4, 9, 9, 0, 0, 9),
            (5, 4, 11, 6, 1, 0),
            (6, 0, 0, 0, 0, 0),
        ],
    )


def test_rejects_spam_host_but_not_small_host_with_high_failure_rate(spark):
    rng = random.Random(6)
    hosts = {f"site{i}": (40, i % 6) for i in range(30)}
    hosts |= {"farm": (50, 45), "unlucky": (3, 2), None: (50, 45)}
    pages = [
        ("buy now" if page < spam_count else generate_text(rng, 40), None, host)
        for host, (page_count, spam_count) in hosts.items()
        for page in range(page_count)
    ]
    docs = documents(spark, [(doc_id, *page) for doc_id, page in enumerate(pages)])
    actual = collect_records(evaluate_quality(docs, host=F.col("source")))
    assert {row["source"] for row in actual if not row["host_ok"]} == {"farm"}
    assert all(
        row["kept"] == (row["n_words"] == 40 and row["source"] != "farm")
        for row in actual
    )
    rates = {row["source"]: row["host_rate"] for row in actual}
    assert 0 < rates["site0"] < rates["unlucky"] < 0.5 < rates["farm"] < 0.9
    assert rates[None] is None


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 18, len(doc_counts)))
    rows = list(zip(doc_counts.tolist(), failures.tolist()))
    hosts_df = spark.createDataFrame(rows, "documents long, failures long")
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 18), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[(7, 3)], [(1, 0), (1, 1), (1, 1)], [(5, 0), (9, 0)], [(4, 4)]]
)
def test_beta_prior_is_defined_without_variance_estimate(spark, hosts):
    alpha, beta = fit_beta_prior(
        spark.createDataFrame(hosts, "documents long, failures long")
    )
    doc_counts, failures = zip(*hosts)
    assert alpha / (alpha + beta) == pytest.approx(sum(failures) / sum(doc_counts))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = make_documents_with_duplicates()
    docs = documents(spark, rows).withColumn("KEPT", F.lit("stale"))
    actual = collect_records(
        evaluate_quality(docs, host=F.col("source"), keep_text=True)
    )
    assert sorted(row["text"] or "" for row in actual) == sorted(
        row[1] or "" for row in rows
    )
    assert conflicting_columns_preserved(actual)
    assert all("KEPT" not in row and row["kept"] in (True, False) for row in actual)


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://blog.example.org",
        "no url",
        None,
    ]
    hosts = (
        spark.range(1)
        .select([extract_host(F.lit(url).cast("string")) for url in urls])
        .first()
    )
    assert tuple(hosts) == ("example.org", "blog.example.org", None, None)
