import re
import textwrap
from itertools import pairwise, permutations

import pytest

from roadtally.llm.license_texts import FULL_TEXTS, TEMPLATES
from roadtally.llm.licenses import scan_licenses
from roadtally.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
    mutate_words,
)


def bigrams(text):
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("https:", "http:")))
    )


def compute_dice_coefficient(passage, template):
    return (
        2 * len(set(passage) & set(template)) / (len(set(passage)) + len(set(template)))
    )


def find_matches_without_pruning(text, threshold):
    templates = [(name, bigrams(template)) for name, template in TEMPLATES]
    known_bigrams = set().union(*(template for _, template in templates))
    text_bigrams = bigrams(text)
    match_mask = "".join(
        "x" if bigram in known_bigrams else "." for bigram in text_bigrams
    )
    matched_spans = [
        text_bigrams[match.start() : match.end()]
        for match in re.finditer(r"x(\.{0,6}x)*", match_mask)
    ]
    passages = [*map(bigrams, text.split("\n")), *matched_spans]
    score_groups = [
        [
            (compute_dice_coefficient(passage, template), name)
            for name, template in templates
        ]
        for passage in passages
    ]
    for start, start_bigram in enumerate(text_bigrams):
        candidates = [
            (name, template, text_bigrams[start : start + 2 * len(template)])
            for name, template in templates
            if template[0] == start_bigram
        ]
        spans = [
            (name, template, window[: n + 1])
            for name, template, window in candidates
            for n in range(len(window))
        ]
        score_groups.append(
            [
                (compute_dice_coefficient(span, template), name)
                for name, template, span in spans
                if span[-1] == template[-1]
            ]
        )
    best_scores = {}
    for scores in filter(None, score_groups):
        max_dice, _ = max(scores)
        best_scores |= {
            name: max(best_scores.get(name, 0), dice)
            for dice, name in scores
            if dice == max_dice
        }
    return sorted(
        ((name, dice) for name, dice in best_scores.items() if dice >= threshold),
        key=lambda m: (-m[1], m[0]),
    )


def test_detects_every_template_embedded_as_wrapped_comment(spark):
    def embed_as_comment(text):
        comment = textwrap.fill(
            text.upper(), 50, initial_indent=" * ", subsequent_indent=" * "
        )
        return f"{generate_text(1, 300)}\n{comment.replace('LICENSE', 'LICENCE')}\n{generate_text(2, 300)}"

    scanned_df = scan_licenses(
        create_documents_df(
            spark,
            [(n, embed_as_comment(text)) for n, (_, text) in enumerate(TEMPLATES)],
        )
    )
    assert set(collect_row_counts(scanned_df, "doc_id", "license", "dice")) == {
        (n, name, 1.0) for n, (name, _) in enumerate(TEMPLATES)
    }


def test_detects_consecutive_licenses_on_one_line(spark):
    pairs = list(permutations(FULL_TEXTS, 2))
    texts = [
        " ".join(f"{FULL_TEXTS[first]} {FULL_TEXTS[second]}".split())
        for first, second in pairs
    ]
    # Test a synthetic header both on its own and repeated thousands of times.
    header = (
        "Copyright Example Ltd. All rights reserved. Licensed under the MIT License. "
    )
    texts += [header, header * 5000]
    pairs += [("LicenseRef-All-Rights-Reserved", "MIT")] * 2
    matches_by_doc = dict(
        scan_licenses(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "matches")
        .collect()
    )
    assert matches_by_doc == {
        n: [(name, 1.0) for name in sorted(pair)] for n, pair in enumerate(pairs)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    texts = [
        mutate_words(text, n % 3, n) + f" {generate_text(n, n % 4)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    texts += [FULL_TEXTS["MIT"][:length] for length in range(200, 1000, 50)] + [
        "\n".join(texts[:12])
    ]
    for row in scan_licenses(
        create_documents_df(spark, enumerate(texts)), threshold=threshold
    ).collect():
        assert [tuple(match) for match in row.matches] == find_matches_without_pruning(
            row.text, threshold
        )


def test_edge_case_rows_have_no_matches_and_ties_sort_by_name(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=["license", "matches"])
    )
    assert collect_row_counts(scanned_df, "license", "dice", "matches") == {
        (None, None, ()): len(EDGE_CASE_ROWS)
    }
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    templates = [("b", "free for all"), ("a", "Free, for all!"), ("wordless", "")]
    assert scan_licenses(
        create_documents_df(spark, [(1, "free for all")]), templates
    ).first().matches == [("a", 1.0), ("b", 1.0)]


def test_query_results_match_license_notices_in_documents(spark, data_dir):
    license_by_notice = {
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Apache License": "Apache-2.0",
    }
    joined_df = document_licenses(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert joined_df.filter("license IS NOT NULL").count() > 0
    for row in joined_df.collect():
        expected = sorted(
            name
            for notice, name in license_by_notice.items()
            if notice in (row.text or "")
        )
        assert row.all_licenses == ",".join(expected) and row.license in (
            expected or [None]
        )
