import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32

from arealis.llm.jobs import URL_RULES
from arealis.llm.kernels.arrays import GOLDEN, mix64
from arealis.llm.url_filter import (
    ALLOW,
    BLOCK,
    HASH_BITS,
    UrlModel,
    UrlRule,
    classify_urls,
    build_seed_urls,
    url_host,
)
from tests.llm.corpus import TextGenerator, make_documents_df, lower, collect_rows

# The URLs in these tests are fictitious.
TOPICS = {
    True: "casino roulette poker jackpot viagra popunder keygen".split(),
    False: "library docs manual science recipes news museum".split() + [""] * 7,
}


def make_labelled_urls(spark):
    generator, examples = TextGenerator(16), []
    for blocked, topic in [
        (blocked, topic) for blocked in TOPICS for topic in TOPICS[blocked]
    ] * 40:
        topic_slug = "-".join(generator.sample([topic, *generator.words(1)], 2))
        filler = generator.words(1)[0]
        host, path = (
            (topic_slug, filler) if generator.random() < 0.7 else (filler, topic_slug)
        )
        examples.append(
            (
                f"https://{host}.{generator.choice(['test', 'example.net'])}/{path}",
                blocked,
            )
        )
    return spark.createDataFrame(examples, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(make_labelled_urls(spark))


def run_url_filter(spark, model, urls, rules=()):
    docs_df = make_documents_df(
        spark, [(i, None) for i in range(len(urls))], clashing=True, url=urls
    )
    return sorted(
        collect_rows(classify_urls(docs_df, model, rules)),
        key=lambda row: row["doc_id"],
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    cases = {
        "HTTP://WWW.Example.ORG/es/A?x=/y#z": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
        ),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://casino.example.org/ES/": ("casino.example.org", "/ES/", "org/"),
        "http://example.org": ("example.org", "", None),
        "x://É.com:80/de/?u=http://a.org/": ("É.com:80", "/de/", None),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = run_url_filter(spark, model, [*cases, None], URL_RULES)
    assert [(row["host"], row["path"], row["rule"]) for row in rows] == [
        *cases.values(),
        cases[None],
    ]
    assert [i for i, row in enumerate(rows) if row["verdict"] != ALLOW] == [0, 1, 6]


def reference_url_verdict(url, model, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    margin = model.bias
    for part_index, part in enumerate((host, path)):
        text = f".{re.sub('[-_/]', '.', lower(part))}.".encode()
        ngrams = {
            text[i : i + n] for n in (3, 4, 5) for i in range(max(len(text) - n + 1, 1))
        }
        packed_ngrams = np.array(
            [int.from_bytes(ngram.rjust(8, b"\0"), "little") for ngram in ngrams],
            np.uint64,
        )
        buckets = set((mix64(packed_ngrams + GOLDEN) >> 64 - HASH_BITS).tolist())
        margin += sum(
            float(model.weights[(part_index << HASH_BITS) + i]) for i in buckets
        ) / math.sqrt(len(buckets))
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    verdict = rule.verdict if rule else BLOCK if margin > 0 else ALLOW
    return (
        host,
        path,
        rule and rule.host + rule.path,
        pytest.approx(1 / (1 + math.exp(-margin))),
        verdict,
    )


def test_matches_reference_implementation(spark, model):
    generator = TextGenerator(33)
    hosts = ["", "Poker.", "news.", "é.", "a-b_c."], [
        "example.org",
        "EXAMPLE.com",
        "org",
        "test",
    ]
    paths = ["", "/", "/es/", "/en/1", "/fr/", "/de/"], [
        "",
        "casino",
        "?q=/de/",
        "#top",
        "Library/7",
    ]
    urls = [
        None,
        "no scheme",
        *(
            "x://" + "".join(map(generator.choice, [*hosts, *paths]))
            for _ in range(300)
        ),
    ]
    columns = ("host", "path", "rule", "block_chance", "verdict")
    actual = [
        tuple(row[name] for name in columns)
        for row in run_url_filter(spark, model, urls, URL_RULES)
    ]
    assert actual == [reference_url_verdict(url, model, URL_RULES) for url in urls]


def test_precision_and_recall_on_held_out_seed_hosts(spark):
    examples_df, fold, rows = (
        build_seed_urls(spark),
        crc32(url_host(col("url"))) % 5,
        [],
    )
    for i in range(5):
        rows += collect_rows(
            classify_urls(
                examples_df.where(fold == i), UrlModel.fit(examples_df.where(fold != i))
            )
        )
    blocked_labels = [row["blocked"] for row in rows if row["verdict"] == BLOCK]
    precision = sum(blocked_labels) / len(blocked_labels)
    recall = sum(blocked_labels) / sum(row["blocked"] for row in rows)
    # The seed set is small and the model cannot learn words unique to a held-out host, so recall is only about 50%.
    assert precision > 0.7 and recall > 0.45


def test_block_rule_wins_ties(spark, model):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/ab")]
    assert (
        run_url_filter(spark, model, ["http://a.test/abc"], rules)[0]["verdict"]
        == BLOCK
    )


def test_model_classifies_unseen_urls(spark, model):
    spam = [
        "https://luckyroulette777.test/" + "a1/" * 50_000,
        "http://buy-viagra.test/",
        "http://x.test/poker-jackpot",
    ]
    benign = [
        "https://town-library.test/hours",
        "http://qwzx.example.net/en/5",
        "https://docs.compiler.test/manual/",
    ]
    assert [row["verdict"] for row in run_url_filter(spark, model, spam + benign)] == [
        BLOCK
    ] * 3 + [ALLOW] * 3


def test_held_out_accuracy(spark):
    examples_df = make_labelled_urls(spark)
    is_held_out = crc32("url") % 4 == 0
    rows = collect_rows(
        classify_urls(
            examples_df.where(is_held_out),
            UrlModel.fit(examples_df.where(~is_held_out)),
        )
    )
    assert sum(
        (row["verdict"] == BLOCK) == row["blocked"] for row in rows
    ) > 0.95 * len(rows)


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained = UrlModel.fit(
        spark.createDataFrame(
            [(None, True), ("http://a", None)], "url string, blocked boolean"
        )
    )
    assert (
        run_url_filter(spark, untrained, ["http://casino.test/"])[0]["verdict"] == ALLOW
    )
    assert run_url_filter(spark, model, []) == []
