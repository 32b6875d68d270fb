"""Tests for the suffix array and line deduplication against brute-force references."""

import random
import re
from collections import Counter
from itertools import takewhile

from pyspark.sql import functions as F

from signalbox.llm.line_dedup import MIN_DOCS, dedup_lines, find_repeated_runs
from signalbox.llm.prefix_sums import with_prefix_sum
from signalbox.llm.suffix_array import build_suffix_array
from tests.building import make_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def common_prefix(left, right):
    return [a for a, _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right))]


def reference_line_dedup(texts, min_lines, min_chars):
    """Deduplicate runs of lines by brute force, comparing each suffix with all earlier ones."""

    def meets_dedup_threshold(run):
        run_text = "\n".join(run)
        n_words = len(re.findall(r"\w+", run_text))
        doc_frequency = sum(f"\n{run_text}\n" in f"\n{text}\n" for text in texts)
        is_frequent = n_words and doc_frequency >= max(
            MIN_DOCS, len(texts) / 10 ** (n_words + 1)
        )
        return len(run_text) + 1 >= min_chars or is_frequent

    seen_suffixes, results = [], []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            run = max(
                (common_prefix(lines[start:], suffix) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            for n_lines in range(min_lines, len(run) + 1):
                if meets_dedup_threshold(run[:n_lines]):
                    removed_indices.update(range(start, start + n_lines))
            seen_suffixes.append(lines[start:])
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append(("\n".join(retained_lines), len(removed_indices)))
    return results


def test_prefix_sums_carry_across_blocks(spark):
    numbers_df = spark.range(100).withColumn("odd", F.col("id") % 2)
    prefix_sums_df = with_prefix_sum(
        numbers_df, F.col("id"), ["odd"], F.shiftright("id", 3), ["id"]
    )
    assert_rows(
        prefix_sums_df, [(n, n % 2, sum(range(n % 2, n, 2))) for n in range(100)]
    )


def test_suffix_array_matches_naive_sort(spark):
    rng = random.Random(1)
    base = rng.choices([-(2**62), 5, 2**62], k=13)
    sequences = [base, base, base[:6] + [99] + base[6:], [5] * 11, base[3:], [77]]
    sequences += [rng.choices([5, 2**62], k=12) for _ in range(8)]
    symbols = [
        (n, 100 * n + i, s)
        for n, seq in enumerate(sequences)
        for i, s in enumerate(seq)
    ]
    counts = Counter(symbol for *_, symbol in symbols)
    suffixes = sorted(
        (list(takewhile(lambda s: counts[s] > 1, sequences[n][pos % 100 :])), pos)
        for n, pos, symbol in symbols
        if counts[symbol] > 1
    )
    expected = [
        (pos, rank, len(common_prefix(suffix, suffixes[rank - 1][0])) if rank else 0)
        for rank, (suffix, pos) in enumerate(suffixes)
    ]
    symbols = make_df(spark, "seq bigint, pos bigint, id bigint", symbols)
    assert_rows(build_suffix_array(symbols, ["id"], max_tie_rows=9), expected)


def test_removes_only_later_duplicates_of_runs_meeting_threshold(
    spark, small_cluster_limits, written_plans
):
    rng = random.Random(2)
    lines = ["", "}", "else", "return 0", "a line of more than twenty-five characters"]
    texts = [
        "\n".join(rng.choices(lines + [f"own {n}"], k=rng.randint(1, 14)))
        for n in range(70)
    ]
    texts += [texts[3], "}\n" * 15]
    deduped_df = dedup_lines(
        make_documents_df(spark, list(enumerate(texts))), min_lines=2, min_chars=18
    )
    expected = reference_line_dedup(texts, min_lines=2, min_chars=18)
    assert_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        [(n, *e) for n, e in enumerate(expected)],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_removes_short_boilerplate_but_keeps_chance_repeats_and_layout(spark):
    texts, expected = [], []
    for n in range(1_500):
        body = [
            generate_text(f"first {n}", 12),
            "",
            "}",
            generate_text(f"second {n}", 12),
        ]
        if n % 125 == 1:
            body.insert(0, "Yes.")
        if n in (4, 7):
            body += ["So it is.", f"own {n}"] + [
                f"So it is.\nown {n} {i}" for i in range(10)
            ]
        boilerplate = (
            ["All rights reserved."] if n % 3 == 0 else ["Share"] if n % 30 == 2 else []
        )
        if n % 126 == 5:
            boilerplate = ["Home", "About", "Contact"]
        is_first_occurrence = n in (0, 2, 5)
        texts.append((n, "\n".join(body + boilerplate)))
        expected.append(
            (n, texts[-1][1], 0)
            if is_first_occurrence
            else (n, "\n".join(body), len(boilerplate))
        )
    deduped_df = dedup_lines(make_documents_df(spark, texts))
    assert_rows(deduped_df.select("doc_id", "text", "removed_lines"), expected)


def test_reports_maximal_runs_with_first_occurrence(spark):
    passage = f"{generate_text(1)}\nshort\n{generate_text(2)}"
    texts = [
        (9, f"{generate_text(3)}\n{passage}\nend"),
        (4, passage),
        (5, f"short\n{generate_text(4)}"),
    ]
    assert_rows(find_repeated_runs(make_documents_df(spark, texts)), [(9, 1, 3, 4, 0)])


def test_handles_edge_case_rows(spark):
    shared_line = generate_text(1)
    long_text = "\n".join(f"line number {n}" for n in range(30_000))
    texts = [
        (None, f"mine\n{shared_line}"),
        (1, shared_line),
        (1, shared_line),
        (2, shared_line),
        (3, None),
        (4, ""),
    ]
    texts += [(5, ""), (6, f"{long_text}\n{shared_line}\n{'x' * 10**6}")]
    deduped_df = dedup_lines(with_conflicting_columns(make_documents_df(spark, texts)))
    assert_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        [
            (None, "mine", 1),
            (1, shared_line, 0),
            (1, shared_line, 0),
            (2, "", 1),
            (3, None, 0),
            (4, "", 0),
        ]
        + [(5, "", 0), (6, f"{long_text}\n{'x' * 10**6}", 1)],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_empty_corpus(spark):
    assert rows(dedup_lines(make_documents_df(spark, []))) == []
