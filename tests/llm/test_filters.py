"""Importance resampling and URL filtering. The spoilt texts and the URLs are made up for the tests."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest

from cutline.execution import create_small_df
from cutline.functions.randomness import random_stream, uniform
from cutline.llm import queries
from cutline.llm.batches import extend_hash, token_hashes
from cutline.llm.corpus import read
from cutline.llm.importance import get_high_quality_ids, gumbel_top_k, resample
from cutline.llm.urls import (
    UrlClassifier,
    UrlRule,
    classify_urls,
    label_by_words,
    url_features,
)
from tests.llm.corpora import (
    INVALID_ID_ROWS,
    texts_by_id,
    documents,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import index_by_key, records

PAGE_SCHEMA = "page_id long, url string"


def test_resampling_filters_held_out_documents_by_quality(spark, large_data):
    targets_df = get_high_quality_ids(read(spark, large_data, "labels")).filter(
        "doc_id % 2 = 0"
    )
    result = index_by_key(
        resample(read(spark, large_data, "documents"), targets_df), "doc_id"
    )
    held_out = [
        row
        for row in read_rows(large_data, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    high_quality, low_quality = (
        [result[doc_id]["kept"] for doc_id, quality in held_out if quality == label]
        for label in (1, 0)
    )
    assert sum(high_quality) / len(high_quality) > 0.98
    assert sum(low_quality) / len(low_quality) < 0.1


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weighted_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_ids = [
        row.doc_id for row in gumbel_top_k(weighted_df, 2000).filter("kept").collect()
    ]
    assert len(sampled_ids) == 2000
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 2000 == pytest.approx(
        0.75, abs=0.03
    )
    repartitioned_sample = (
        gumbel_top_k(weighted_df.repartition(5), 2000).filter("kept").collect()
    )
    assert {row.doc_id for row in repartitioned_sample} == set(sampled_ids)


def test_weights_and_sample_match_naive_ngram_counting(spark):
    @cache
    def get_bucket(*ngram: bytes) -> int:
        hashes = [
            token_hashes([token], bytes(byte > 32 for byte in range(256)))[0]
            for token in ngram
        ]
        return (
            int((extend_hash(*hashes) if len(ngram) > 1 else hashes[0])[0]) >> 32
        ) * n_buckets >> 32

    def extract_features(text: str) -> list[int]:
        bigrams = list(
            pairwise(
                tokens := re.findall(
                    rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-\x7f]+", text.encode()
                )
            )
        )
        bigram_buckets = (
            0 if i >= 2 and pair == bigrams[i - 2] else get_bucket(*pair)
            for i, pair in enumerate(bigrams)
        )
        return [*map(get_bucket, tokens), *bigram_buckets]

    n_buckets, k = 300, 25
    texts = [
        random_text(seed, 5 * seed).replace(
            " ", ", " if seed % 3 else "! no no no ", seed
        )
        for seed in range(60)
    ]
    doc_features = list(map(extract_features, texts))
    raw, target = (
        Counter(bucket for doc in corpus for bucket in doc)
        for corpus in (doc_features, doc_features[:20])
    )
    smoothed = {
        bucket: target[bucket] + 5 * n_buckets * count / raw.total()
        for bucket, count in raw.items()
    }
    log_ratios = {
        bucket: math.log(
            smoothed[bucket] / sum(smoothed.values()) * raw.total() / raw[bucket]
        )
        for bucket in raw
    }

    targets_df = spark.range(20).toDF("doc_id")
    result = resample(
        documents(spark, enumerate(texts)), targets_df, k, n_buckets=n_buckets
    ).orderBy("doc_id")
    result = records(
        result.withColumn("draw", uniform(random_stream(0, "gumbel", "doc_id")))
    )
    weights = [
        255 * sum(map(log_ratios.get, features)) / (len(features) + 10)
        for features in doc_features
    ]
    assert [row["log_weight"] for row in result] == pytest.approx(weights, abs=1e-6)
    gumbel_keys = [
        weight - math.log(-math.log(row["draw"]))
        for weight, row in zip(weights, result)
    ]
    assert [row["kept"] for row in result] == [
        key >= sorted(gumbel_keys)[-k] for key in gumbel_keys
    ]


def test_resampling_handles_edge_case_rows(spark):
    noisy_texts = [
        random_text(seed, 200).upper().replace(" ", "!! ") for seed in range(5)
    ]
    texts = [
        *(random_text(seed, 200) for seed in range(20)),
        *noisy_texts,
        random_text(0, 200),
        random_text(7, 100_000),
        None,
        "",
    ]
    rows = [*enumerate(texts), *INVALID_ID_ROWS]
    targets_df = create_small_df(
        spark, [(doc_id,) for doc_id in [*range(10), 0, 26, None, 777]], "doc_id long"
    )
    result = index_by_key(
        resample(documents(spark, rows), targets_df, k=len(texts_by_id(rows)) - 5),
        "doc_id",
    )
    assert result.keys() == texts_by_id(rows).keys()
    assert {doc_id for doc_id, row in result.items() if not row["kept"]} == set(
        range(20, 25)
    )
    assert result[0]["log_weight"] == pytest.approx(result[25]["log_weight"])
    assert result[26]["n_features"] == 199_999
    assert result[27]["log_weight"] == result[28]["log_weight"] == 0


def test_resampling_handles_empty_targets_and_empty_corpus(spark):
    empty_targets_df = create_small_df(spark, [], "doc_id long")
    assert (
        resample(documents(spark, enumerate(["a b", "!!", None])), empty_targets_df)
        .filter("kept")
        .count()
        == 3
    )
    assert resample(documents(spark, []), empty_targets_df).count() == 0


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://É.net/fr/a://b": ("É.net", "/fr/a://b", "net/fr/", "block"),
        "http://net/es/"
        + "a" * 100_000: ("net", "/es/" + "a" * 100_000, "net/es/", "block"),
        "http://example.com": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "http://a.net?/es/": ("a.net", "", None),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None)),
    }
    rows = [*enumerate(expected), (0, next(iter(expected))), (None, None)]
    pages_df = with_conflicting_columns(create_small_df(spark, rows, PAGE_SCHEMA))
    classified_df = classify_urls(pages_df, queries.URL_RULES)
    result = records(classified_df)
    assert classified_df.columns == [*pages_df.columns, "block_probability"] and len(
        result
    ) == len(rows)
    for row in result:
        prediction = "block" if row["block_probability"] > 0.5 else "allow"
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            *expected[row["url"]],
            prediction,
        )[:4]
        assert row["features"] == row["row"] == "extra"


def test_classifier_handles_single_class_or_empty_training_data(spark):
    pages_df = create_small_df(
        spark, [(1, "http://a.example/"), (2, "http://b.test/")], PAGE_SCHEMA
    )
    assert [row.verdict for row in classify_urls(pages_df, []).collect()] == [
        "allow",
        "allow",
    ]
    classifier = UrlClassifier(
        create_small_df(
            spark, [("http://b.test/", True)], "url string, blocked boolean"
        )
    )
    assert [
        row.verdict for row in classify_urls(pages_df, [], classifier).collect()
    ] == ["block", "block"]
    assert classify_urls(pages_df.limit(0), queries.URL_RULES).count() == 0
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, [UrlRule("deny", "test", "/")])


def test_block_takes_precedence_among_equal_length_rules(spark):
    pages_df = create_small_df(spark, [(1, "http://a.test/b/")], PAGE_SCHEMA)
    for verdicts in (["allow", "block"], ["block", "allow"]):
        rules = [
            UrlRule(verdicts[0], "a.test", "/"),
            UrlRule(verdicts[1], "test", "/b/"),
        ]
        assert classify_urls(pages_df, rules).first().verdict == "block"


def test_classifier_scores_unseen_hosts_by_lexical_features(spark, without_broadcasts):
    rng = random.Random(0)

    def make_labeled_url(i):
        name = "".join(rng.choices("abcdefgh", k=8))
        if i % 3:
            return f"https://{name}.example/{random_text(i, 1)}/{i}", False
        return (
            f"https://{name}.example/{rng.getrandbits(60)}?id={i}&r={rng.getrandbits(20)}",
            True,
        )

    rows = [make_labeled_url(i) for i in range(900)]
    schema = "url string, blocked boolean"
    classifier = UrlClassifier(
        create_small_df(spark, [*rows[:600], ("x", None)], schema),
        n_trees=5,
        max_examples=400,
    )
    scored = records(classifier.score(create_small_df(spark, rows[600:], schema)))
    assert (
        sum((row["block_probability"] > 0.5) == row["blocked"] for row in scored)
        >= 0.98 * 300
    )


def test_lexical_features_match_worked_example(spark):
    url = "http://a-b.cc/x/12.html?utm_source=1&q=2#z"
    entropy = -sum(
        url.count(char) / len(url) * math.log2(url.count(char) / len(url))
        for char in set(url)
    )
    result = url_features(create_small_df(spark, [(url,)], "url string")).first()
    assert (
        result.length,
        result.host_depth,
        result.path_depth,
        result.extension_length,
    ) == (42, 2, 2, 4)
    assert (result.n_parameters, result.n_tracking_parameters, result.host_hyphens) == (
        2,
        1,
        1,
    )
    assert (result.digit_ratio, result.entropy) == pytest.approx((4 / 42, entropy))


def expected_rule_match(url):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.encode().lower().decode()
    matches = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matches, key=lambda rule: len(rule.host + rule.path), default=None),
    )


def test_url_query_applies_rules_and_predicts_both_classes_for_unmatched_urls(
    spark, large_data
):
    result = index_by_key(queries.url_verdicts(spark, large_data), "page_id")
    pages = read_rows(large_data, "pages", "page_id", "url")
    assert len(result) == len(pages)
    for page_id, url in pages:
        row, (host, path, rule) = result[page_id], expected_rule_match(url)
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            rule and rule.host + rule.path,
        )
        assert rule is None or row["verdict"] == rule.verdict
    unmatched_counts = Counter(
        row["verdict"] for row in result.values() if row["rule"] is None
    )
    assert 0 < unmatched_counts["block"] < 0.1 * unmatched_counts["allow"]


@pytest.mark.parametrize("held_out", ["url LIKE '%.net/%'", "url LIKE '%://m.%'"])
def test_classifier_generalizes_to_unseen_suffixes_and_hosts(
    spark, large_data, held_out
):
    labeled_df = label_by_words(read(spark, large_data, "pages"))
    scored = records(
        UrlClassifier(labeled_df.filter(f"NOT {held_out}"), n_trees=5).score(
            labeled_df.filter(held_out)
        )
    )
    for label in (False, True):
        predictions = [
            row["block_probability"] > 0.5 for row in scored if row["blocked"] == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)
