from collections import Counter, defaultdict
from statistics import mean, variance

import numpy as np
import pytest

from arealis.llm.quality_rules import (
    drop_rejected_documents,
    fit_beta_prior,
    evaluate_documents,
    compute_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    collect_rows,
    words,
)


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_metrics_match_reference_without_python_udfs(spark):
    generator = TextGenerator(2)
    rows = [
        (i, "".join(generator.choices(["a ", "b ", "A\t", "\n", "<é>", "\r"], k=i)))
        for i in range(120)
    ]
    rows += [
        (200, generator.prose(8000)),
        (201, "a a a"),
        (202, "a a a a"),
        *EDGE_CASE_ROWS,
    ]
    metrics_df = compute_text_metrics(make_documents_df(spark, rows))
    assert {row.pop("doc_id"): row for row in collect_rows(metrics_df)} == {
        i: reference_quality_metrics(text) for i, text in rows
    }
    assert set(
        compute_text_metrics(make_documents_df(spark, rows, clashing=True)).columns
    ) > {"words", "lines", "windows", "others"}
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()


def test_fit_beta_prior_recovers_distribution_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    assert fit_beta_prior(
        rates.mean(), rates.var(ddof=1), (1 / sizes).mean()
    ) == pytest.approx((2, 8), rel=0.05)


def test_rejects_low_quality_host_and_shrinks_small_host_rate_towards_prior(spark):
    generator = TextGenerator(3)
    counts_by_host = {f"site{i}": (18, 2) for i in range(12)} | {
        "farm": (10, 140),
        "small": (1, 2),
        None: (1, 30),
    }
    pages = [
        (host, is_good)
        for host, (n_good, n_bad) in counts_by_host.items()
        for is_good in [True] * n_good + [False] * n_bad
    ]
    # Synthetic texts that fail the quality rules.
    low_quality_texts = [
        None,
        "too short",
        "buy now " * 40,
        " | ".join(generator.words(60)),
        f"{generator.prose(12)}\n" + "Menu\n" * 12,
    ]
    rows = [
        (
            i or None,
            generator.prose(20) if is_good else generator.choice(low_quality_texts),
        )
        for i, (_, is_good) in enumerate(pages)
    ]
    rows, pages = [*rows, rows[1]], [*pages, pages[1]]
    docs_df = make_documents_df(
        spark, rows, clashing=True, source=[host for host, _ in pages]
    )

    evaluated_rows = collect_rows(evaluate_documents(docs_df))
    host_stats = {row["host"]: row for row in evaluated_rows}
    assert len(evaluated_rows) == len(rows) and {
        host for host in host_stats if host_stats[host]["host_rejected"]
    } == {"farm"}
    sizes, failures = np.array(
        [
            (row["host_docs"], row["host_failures"])
            for host, row in host_stats.items()
            if host
        ]
    ).T
    alpha, beta = fit_beta_prior(
        (failures / sizes).mean(), (failures / sizes).var(ddof=1), (1 / sizes).mean()
    )
    assert host_stats["small"]["host_failure_rate"] == pytest.approx(
        (2 + alpha) / (3 + alpha + beta)
    )

    filtered_df = drop_rejected_documents(docs_df)
    expected = Counter(
        row[0]
        for row, (host, is_good) in zip(rows, pages)
        if is_good and host != "farm"
    )
    assert (
        filtered_df.columns == docs_df.columns
        and Counter(row["doc_id"] for row in collect_rows(filtered_df)) == expected
    )
    assert Counter(row["doc_id"] for row in evaluated_rows if row["kept"]) == expected


def test_filter_decisions_match_reference(spark):
    def fails_rules(text):
        n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words = (
            reference_quality_metrics(text).values()
        )
        is_malformed = (
            10 * n_symbols > n_words
            or (n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines)
            or not 2 * n_words <= word_chars <= 15 * n_words
        )
        return n_words < 50 or 2 * n_repeat_words > n_words or is_malformed

    generator = TextGenerator(32)
    rows = []
    failures_by_host = defaultdict(list)
    for host, failure_prob in [
        (f"h{i}", generator.betavariate(2, 3)) for i in range(40)
    ]:
        for _ in range(generator.randint(1, 25)):
            rows.append(
                (
                    len(rows),
                    generator.prose(3 if generator.random() < failure_prob else 16),
                    host,
                )
            )
            failures_by_host[host].append(fails_rules(rows[-1][1]))
    rates = [mean(flags) for flags in failures_by_host.values()]
    mean_inverse_size = mean(1 / len(flags) for flags in failures_by_host.values())
    prior_strength = (1 - mean_inverse_size) / (
        variance(rates) / mean(rates) / (1 - mean(rates)) - mean_inverse_size
    ) - 1
    smoothed_rates = {
        host: (sum(flags) + prior_strength * mean(rates))
        / (len(flags) + prior_strength)
        for host, flags in failures_by_host.items()
    }
    assert (
        any(
            mean(flags) > 0.5 >= smoothed_rates[host]
            for host, flags in failures_by_host.items()
        )
        and max(smoothed_rates.values()) > 0.5
    )

    evaluated_rows = collect_rows(
        evaluate_documents(
            make_documents_df(spark, rows, source=[row[2] for row in rows])
        )
    )
    assert {
        row["doc_id"]: (row["host_failure_rate"], row["kept"]) for row in evaluated_rows
    } == {
        doc_id: (
            pytest.approx(smoothed_rates[host]),
            not fails_rules(text) and smoothed_rates[host] <= 0.5,
        )
        for doc_id, text, host in rows
    }


def test_empty_table(spark):
    assert (
        collect_rows(evaluate_documents(make_documents_df(spark, [], source=[]))) == []
    )
