import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.llm import cliques, jaccard_join, layout
from roadtally.llm.components import connected_components
from roadtally.llm.jaccard_join import drop_near_duplicates, similarity_classes
from roadtally.llm.partenum import BAND_MASK, PartEnum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    generate_text,
    build_shingles,
    mutate_words,
)


def compute_classes_brute_force(rows, width, percent):
    shingles_by_doc = {doc_id: build_shingles(text, width) for doc_id, text in rows}
    component_ids, link_counts = {
        doc_id: doc_id for doc_id in shingles_by_doc
    }, Counter()
    for (left_id, left), (right_id, right) in combinations(shingles_by_doc.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts.update((left_id, right_id))
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: min_id if value == max_id else value
                for doc_id, value in component_ids.items()
            }
    return Counter(
        (
            doc_id,
            len(shingles_by_doc[doc_id]),
            component_ids[doc_id],
            link_counts[doc_id],
        )
        for doc_id in shingles_by_doc
    )


def generate_near_duplicate_rows():
    """Generate near-threshold and exact duplicates, a similarity chain, prefixes and texts sharing a long passage."""
    base_text = generate_text(1, 150)
    passage = generate_text(2, 90)
    words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(mutate_words(base_text, n % 7, n) for n in range(90)),
        *(base_text.upper().replace(" ", "\t ") for _ in range(30)),
        *(" ".join(words[start : start + 80]) for start in range(100, 300, 5)),
        *(" ".join(words[:length]) for length in range(1, 45)),
        *(f"{passage} {generate_text(100 + n, n)}" for n in range(1, 50)),
        *(generate_text(200 + n, n) for n in range(1, 60)),
        "É b",
        "é b",
    ]
    return list(
        zip(random.Random(3).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize(
    ("percent", "subparts", "tolerance"),
    [(85, 3, 1), (80, 3, 1), (50, 5, 2), (100, 1, 0)],
)
def test_sets_at_threshold_share_signature_for_any_probe_selection(
    spark, percent, subparts, tolerance
):
    scheme = PartEnum(percent, subparts, tolerance)
    rng = np.random.default_rng(0)
    band_rows = (
        spark.range(1, 700).select("id", F.inline(scheme.bands(F.col("id")))).collect()
    )
    probe_counts = {(size, band): count for size, band, count in band_rows}
    for union_size in [*range(1, 700), *list(range(1, 40)) * 30]:
        elements = rng.integers(-(2**63), 2**63, union_size)
        num_differences = union_size * (100 - percent) // 100
        offset = rng.choice([0, num_differences // 2])
        pair = elements[offset:], elements[: union_size - num_differences + offset]
        band = min(b for b in range(20) if (max(map(len, pair)), b) in probe_counts)
        signature_sets = [
            {s for s in scheme.signatures(subset).tolist() if s & BAND_MASK == band}
            for subset in pair
        ]
        for subset, signatures, other_signatures in zip(
            pair, signature_sets, signature_sets[::-1], strict=True
        ):
            assert (
                len(signatures - other_signatures)
                < probe_counts[len(subset), band]
                <= len(signatures)
            )


@pytest.mark.parametrize(
    ("width", "percent", "block_docs", "broadcast_keys"),
    [(4, 85, 256, 10**6), (5, 80, 9, 0)],
)
def test_classes_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, block_docs, broadcast_keys
):
    monkeypatch.setattr(layout, "MAX_BROADCAST_KEYS", broadcast_keys)
    rows = generate_near_duplicate_rows()
    edge_case_rows = [
        *rows[20:40],
        (None, rows[20][1]),
        (rows[21][0], "a shorter text under the same id"),
    ]
    docs_df = create_documents_df(
        spark, rows + edge_case_rows, clashing=["n_shingles", "text_hash", "bucket"]
    )
    classes_df = similarity_classes(docs_df, width, percent, block_docs=block_docs)
    assert collect_row_counts(classes_df) == compute_classes_brute_force(
        rows, width, percent
    )


@pytest.fixture
def meetings(monkeypatch):
    """Record each pass's mean number of block comparisons per document and bucket, for doc_id >= 1000."""
    original_links = jaccard_join._links
    mean_comparisons = []

    def record_comparisons(blocks_df, **kwargs):
        mean_comparisons.append(
            blocks_df.filter("doc_id >= 1000")
            .selectExpr("avg(if(block < open, blocks, open + 1))")
            .first()[0]
        )
        return original_links(blocks_df, **kwargs)

    monkeypatch.setattr(jaccard_join, "_links", record_comparisons)
    return mean_comparisons


def test_link_counts_are_exact_without_all_pairs_comparison(spark, meetings):
    base_text = generate_text(9, 120)
    high_similarity_rows = [(1000 + n, f"{base_text} {n % 280}") for n in range(300)]
    lower_similarity_rows = [
        (n, mutate_words(base_text, 2 + n % 2, n)) for n in range(6)
    ]
    classes_df = similarity_classes(
        create_documents_df(spark, high_similarity_rows + lower_similarity_rows),
        4,
        85,
        block_docs=3,
        prove_cliques=True,
    )
    assert collect_row_counts(classes_df) == compute_classes_brute_force(
        high_similarity_rows + lower_similarity_rows, 4, 85
    )
    # The high-similarity rows span over 90 blocks, but each is compared only with its own block
    # and the blocks of the lower-similarity rows.
    assert len(meetings) == 1 and meetings[0] < 5


@pytest.mark.parametrize(
    "rows", [generate_near_duplicate_rows(), []], ids=["planted", "empty"]
)
def test_prove_cliques_preserves_classes_and_counts(spark, rows):
    classes_df = similarity_classes(
        create_documents_df(spark, rows, clashing=["clique"]),
        block_docs=9,
        prove_cliques=True,
    )
    assert collect_row_counts(classes_df) == compute_classes_brute_force(rows, 5, 80)


def test_clique_filter_keeps_only_sets_guaranteed_to_meet_pairwise_threshold(spark):
    centres_df = spark.createDataFrame(
        [(0, list(range(40))), (1, [])], "clique bigint, centre array<bigint>"
    )
    shingle_sets = {
        "same": range(40),
        "less": range(4, 40),
        "too few": range(5, 40),
        "more": range(45),
        "too many": range(46),
    }
    rows = [
        (name, clique, list(values))
        for name, values in shingle_sets.items()
        for clique in (0, 1, 2)
    ]
    candidates_df = spark.createDataFrame(
        rows, "name string, clique bigint, shingles array<bigint>"
    )
    members_df = cliques.filter_near_centre(candidates_df, centres_df, 80)
    assert collect_row_counts(members_df, "name", "clique") == Counter(
        (name, 0) for name in ("same", "less", "more")
    )


def test_disabling_link_counts_preserves_classes_and_prunes_comparisons(
    spark, meetings
):
    rows = generate_near_duplicate_rows() + [
        (1000 + n, f"{generate_text(9, 60)} {n}") for n in range(300)
    ]
    classes_df = similarity_classes(
        create_documents_df(spark, rows), count_links=False, block_docs=3
    )
    assert collect_row_counts(classes_df) == Counter(
        row[:3] for row in compute_classes_brute_force(rows, 5, 80)
    )
    # The 300 near-duplicates span 100 blocks, but each needs only about three block comparisons, all in the first pass.
    assert meetings[0] < 5 and meetings[1] is None


def test_deduplication_keeps_one_document_per_class_and_preserves_columns(spark):
    base_text = generate_text(1, 300)
    rows = [
        (7, base_text),
        (2, mutate_words(base_text, 2, 1)),
        (9, base_text),
        (5, "alone"),
        (5, "alone"),
        (1, None),
        (None, base_text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, clashing=["component_id"])
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id"]
    assert collect_row_counts(deduplicated_df, "doc_id", "component_id") == Counter(
        (doc_id, "other") for doc_id in (1, 2, 5, None)
    )


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(create_documents_df(spark, [])).collect() == []


def test_connected_components_labels_chain_and_star_graphs(spark, out):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (7, 7),
        (800, 800),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), out
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys([*range(501, 600), 999], 500)
