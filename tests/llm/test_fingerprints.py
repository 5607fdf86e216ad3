import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtally.llm.expressions import window_hashes, split_words
from roadtally.llm.fingerprints import MinHasher, add_fingerprints, compare_edits
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    build_shingles,
    mutate_words,
)

TEXT_PAIR_SCHEMA = "text string, edited_text string"


def test_fingerprints_match_reference_binning_densification_and_packing(spark):
    def hash_pairs(hash_fn, pairs, schema):
        rows = (
            spark.createDataFrame(list(pairs), schema)
            .select("a", "b", hash_fn("a", "b"))
            .collect()
        )
        return {(a, b): value for a, b, value in rows}

    hasher = MinHasher(bins=32, bits=2)
    bins = range(32)
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, n)) for n in (1, 6, 9, 30, 400)]
    ).withColumn("words", split_words("text"))
    rows = docs_df.select(
        window_hashes(F.col("words"), 5), hasher.fingerprint("text")
    ).collect()
    probes, ranks = (
        hash_pairs(f, ((a, b) for a in bins for b in bins), "a int, b int")
        for f in (F.hash, F.xxhash64)
    )
    for hashes, fingerprint in rows:
        min_hash_by_bin = {
            (value + 2**63) >> 59: value & -2 for value in sorted(hashes, reverse=True)
        }
        probe_orders = (
            [
                b,
                *(probes[b, n] % 32 for n in range(16)),
                *sorted(bins, key=lambda source_bin: ranks[b, source_bin]),
            ]
            for b in bins
        )
        densified_bins = [
            (
                next(
                    min_hash_by_bin[source_bin]
                    for source_bin in order
                    if source_bin in min_hash_by_bin
                ),
                order[0],
            )
            for order in probe_orders
        ]
        final_hashes = hash_pairs(F.xxhash64, densified_bins, "a bigint, b int")
        assert f"{int(fingerprint, 16):064b}" == "".join(
            f"{final_hashes[entry] & 3:02b}" for entry in densified_bins
        )


@pytest.mark.parametrize(("bits", "length"), [(4, 24), (4, 600), (1, 200)])
def test_minhash_similarity_is_unbiased_jaccard_estimate(spark, bits, length):
    pairs = [
        (
            generate_text(n, length),
            mutate_words(generate_text(n, length), 1 + n % (length // 12), n),
        )
        for n in range(100)
    ]
    errors = []
    for row in compare_edits(
        spark.createDataFrame(pairs, TEXT_PAIR_SCHEMA), MinHasher(bits=bits)
    ).collect():
        shingles = build_shingles(row.text, 5)
        edited_shingles = build_shingles(row.edited_text, 5)
        errors.append(
            row.near_edited
            - len(shingles & edited_shingles) / len(shingles | edited_shingles)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"one {n}", f"other {n}") for n in range(100)] + [("", "word")]
    assert (
        compare_edits(spark.createDataFrame(pairs, TEXT_PAIR_SCHEMA))
        .agg(F.max("near_edited"))
        .first()[0]
        < 0.1
    )


def test_fingerprints_handle_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, "SAME  same\nsame same same")]
    result_rows = add_fingerprints(
        create_documents_df(spark, rows, clashing=["fingerprint"])
    ).collect()
    fingerprints = {row.text: row.fingerprint for row in result_rows}
    assert len(result_rows) == len(rows) and {
        len(fingerprint) for fingerprint in fingerprints.values()
    } == {256}
    assert (
        fingerprints[None] == fingerprints[""] != fingerprints["a"]
        and fingerprints[rows[-1][1]] == fingerprints["same same same same same same"]
    )
    assert add_fingerprints(create_documents_df(spark, [])).collect() == []
    similarity = MinHasher().likeness
    self_similarity = similarity(F.lit(fingerprints["a"]), F.lit(fingerprints["a"]))
    null_similarity = similarity(F.lit(fingerprints["a"]), F.lit(None))
    assert spark.range(1).select(self_similarity, null_similarity).first() == (
        1.0,
        None,
    )


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        MinHasher(bins=100)
