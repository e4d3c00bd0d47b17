from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from contextlib import suppress
from functools import cache
from pathlib import Path
from random import Random
from statistics import quantiles

import pytest

from quotelake.llm.corpus import read_corpus_table
from quotelake.llm.kneser_ney import KneserNeyModel
from quotelake.llm.quality import fit_quality_model, judge_quality
from quotelake.llm.queries import perplexity_quality
from quotelake.operators.joins import split_by_bloom_filter
from quotelake.sources.files import write_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_rows,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
FOREIGN_SYLLABLES = ("zy", "qu", "xü", "wj", "ff")


def extract_ngrams(text, order):
    symbols = ("start",) * (order - 1) + (*text.encode(), "end")
    return [symbols[i : i + order] for i in range(len(symbols) - order + 1)]


def reference_kneser_ney(texts, order):
    """Return a function giving the textbook Kneser-Ney probability of an n-gram's last symbol."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    continuations = defaultdict(list)
    for ngram, count in (entry for level in counts.values() for entry in level.items()):
        continuations[ngram[:-1]].append(count)

    @cache
    def discount(n, k):
        count_freqs = Counter(counts[n].values())
        if not (count_freqs[k] and count_freqs[1] + count_freqs[2]):
            return k / 2
        estimate = (
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(ngram):
        n = len(ngram)
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (context_counts := continuations[ngram[:-1]]):
            return lower_order_prob
        discounted_mass = sum(discount(n, min(count, 3)) for count in context_counts)
        count = counts[n][ngram]
        return (
            count - discount(n, min(count, 3)) + discounted_mass * lower_order_prob
        ) / sum(context_counts)

    return probability


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_dup_lines = sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.mark.parametrize("order", [1, 5])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    training_texts = {
        "en": [generate_text(seed) for seed in range(9)],
        None: [generate_text(1, 9, FOREIGN_SYLLABLES), "", "a"],
    }
    rows = [(0, text, lang) for lang, texts in training_texts.items() for text in texts]
    model = KneserNeyModel.fit(documents(spark, rows), order)
    assert all(row["keys"] == sorted(row["keys"]) for row in model.shards.collect())

    texts = [
        generate_text(1),
        generate_text(99),
        generate_text(2, 30, FOREIGN_SYLLABLES),
        "",
        "k",
        "\x00🙂",
    ]
    eval_rows, expected = [], {}
    for lang in ("en", None, "never counted"):
        reference_prob = reference_kneser_ney(training_texts.get(lang, []), order)
        for text in texts:
            expected[len(eval_rows)] = sum(
                math.log10(reference_prob(ngram))
                for ngram in extract_ngrams(text, order)
            )
            eval_rows.append((len(eval_rows), text, lang))
    for limits in ({}, {"broadcast_bytes": 0, "block_bytes": 1500}):
        scores = model.score(documents(spark, eval_rows), **limits).collect()
        actual = {row.identity.doc_id: row.log10_probability for row in scores}
        assert actual == pytest.approx(expected, rel=1e-6)


def test_reference_probabilities_sum_to_one():
    reference_prob = reference_kneser_ney([generate_text(seed) for seed in range(5)], 3)
    for context in (b"ka", b"zz", ("start", "start")):
        assert sum(
            reference_prob((*context, symbol)) for symbol in [*range(255), "end"]
        ) == pytest.approx(1)


def test_perplexity_bounds_are_computed_per_language(spark):
    rows = [(seed, generate_text(seed, 300), "en") for seed in range(60)]
    rows += [
        (100 + seed, generate_text(seed, 300, FOREIGN_SYLLABLES), "xx")
        for seed in range(60)
    ]
    mislabelled = (-1, generate_text(1, 60, FOREIGN_SYLLABLES), "en")
    template = (
        -2,
        " ".join(f"{'=' * 40} {generate_text(seed, 1)}" for seed in range(60)),
        "en",
    )
    docs = documents(spark, [*rows, mislabelled, template, (-3, "too short", "en")])
    rejected_df = judge_quality(docs, KneserNeyModel.fit(docs, 3)).filter("NOT kept")
    too_short, low_outlier, high_outlier = rejected_df.orderBy("doc_id").collect()
    assert [row.base_failed for row in (too_short, low_outlier, high_outlier)] == [
        True,
        False,
        False,
    ]
    assert (
        low_outlier.byte_perplexity < low_outlier.byte_low
        and high_outlier.byte_perplexity > high_outlier.byte_high
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("n_edits", [0, 9])
@pytest.mark.parametrize("percent", [30, 80])
def test_duplicate_group_counts_once_in_perplexity_bounds(spark, percent, n_edits):
    # The noise document and the near-duplicates are synthetic.
    rows = [
        (-1, generate_text(1, 60, FOREIGN_SYLLABLES)),
        *[(seed, generate_text(seed, 300)) for seed in range(69)],
    ]
    seeds = range(100, 100 + len(rows) * percent // (100 - percent))
    duplicates = [
        (
            seed,
            apply_random_edits(
                generate_text(99, 300, ("ka", "lo", "mi")), seed, n_edits
            ),
        )
        for seed in seeds
    ]
    other_lang_doc = (-2, duplicates[0][1], "xx")
    docs = documents(spark, [other_lang_doc, *rows, *duplicates])
    other_lang_row, noise_row, *remaining_rows = sorted(
        judge_quality(docs, fit_quality_model(docs, 3)).collect()
    )
    assert len(remaining_rows) == 69 + len(duplicates)
    assert (
        other_lang_row.kept
        and not noise_row.kept
        and all(row.kept for row in remaining_rows[:69])
    )
    for unit in ("byte", "word"):
        log_perplexities = [
            round(math.log10(row[f"{unit}_perplexity"]), 3)
            for row in (noise_row, *remaining_rows[:70])
        ]
        q1, median, q3 = quantiles(log_perplexities, method="inclusive")
        lower_bound = min(10 ** (q1 - 2.5 * (q3 - q1)), 10**median / 1.05)
        upper_bound = max(10 ** (q3 + 2.5 * (q3 - q1)), 10**median * 1.05)
        assert (noise_row[f"{unit}_low"], noise_row[f"{unit}_high"]) == pytest.approx(
            (lower_bound, upper_bound)
        )


def test_deduplicated_counts_preserve_all_ngrams(spark, odd_docs, no_docs):
    def collect_ngram_keys(model):
        return {key for row in model.shards.collect() for key in row["keys"]}

    variants_df = documents(
        spark, [f"{generate_text(7)} {word}" for word in FOREIGN_SYLLABLES]
    )
    docs = odd_docs.unionByName(variants_df, allowMissingColumns=True)
    assert collect_ngram_keys(fit_quality_model(docs, 2)) == collect_ngram_keys(
        KneserNeyModel.fit(docs, 2)
    )
    assert collect_ngram_keys(fit_quality_model(no_docs, 2)) == set()


def test_only_duplicate_texts_are_shuffled(spark, configure, monkeypatch):
    # Use random hex digits so that the synthetic texts compress poorly.
    texts = [Random(seed).randbytes(10_000).hex(" ", 8) for seed in range(200)]
    docs = documents(spark, [*texts, texts[0], f"{texts[1]} edited"])
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dir = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")
    file_sizes = {}

    def record_shuffle_bytes():
        for file in Path(local_dir).glob("blockmgr-*/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum(file_sizes.values())

    def write_parquet_spy(df, path):
        count = write_parquet(df, path)
        record_shuffle_bytes()
        return count

    bytes_before = record_shuffle_bytes()
    monkeypatch.setattr("quotelake.workspace.write_parquet", write_parquet_spy)
    fit_quality_model(docs, 1)
    assert 0 < record_shuffle_bytes() - bytes_before < sum(map(len, texts)) / 4


@pytest.mark.parametrize(("filter_words", "most_candidates"), [(1, 1000), (1024, 110)])
def test_bloom_filter_split_preserves_rows_even_when_saturated(
    spark, filter_words, most_candidates
):
    splits = split_by_bloom_filter(
        spark.range(1000), spark.range(100), "id", filter_words
    )
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert (
        set(range(100)) <= set(candidate_ids) and len(candidate_ids) <= most_candidates
    )


def test_quality_filter_agrees_with_sample_labels(spark, sample, sample_texts):
    scored_df = perplexity_quality(spark, sample)
    assert count_rows(scored_df, *COUNT_COLUMNS) == Counter(
        reference_counts(*doc) for doc in sample_texts.items()
    )
    labelled_df = scored_df.join(read_corpus_table(spark, sample, "labels"), "doc_id")
    confusion_matrix = count_rows(
        labelled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scored_df = judge_quality(odd_docs, KneserNeyModel.fit(odd_docs, 2))
    assert count_rows(scored_df, *COUNT_COLUMNS) == Counter(
        reference_counts(*row[:2]) for row in EDGE_CASE_ROWS
    )
    for row in scored_df.collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept is False if row.base_failed else row.kept is not None
    assert judge_quality(no_docs, KneserNeyModel.fit(no_docs, 2)).collect() == []
