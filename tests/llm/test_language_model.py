import random
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtally.llm import language_model, ngram_trie
from roadtally.llm.language_model import NgramModel, Settings
from roadtally.llm.ngram_trie import EliasFano
from roadtally.llm.queries import language_model_scores
from roadtally.llm.word_ids import pack_matrix, unpack_matrix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    split_lowercase_words,
)

SIZE_STRATEGY = st.integers(0, 20) | st.integers(0, 2**20) | st.integers(0, 2**48)


class ReferenceLanguageModel:
    """Reference implementation of the n-gram model using exact counts, without quantisation."""

    def __init__(self, texts, options):
        self.options, self.counts = options, Counter()
        for tokens in (["", *split_lowercase_words(text), ""] for text in texts):
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(end - options.order, 0), end)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.n_words = len(unigram_counts)

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.n_tokens + self.n_words + 1)
        context_count = self.counts[ngram[:-1]]
        prior_mass = (
            self.options.prior * max(context_count, 1) ** self.options.prior_growth
        )
        return (self.counts[ngram] + prior_mass * self.chance(ngram[1:])) / (
            context_count + prior_mass
        )

    def check(self, row, text):
        tokens = ["", *split_lowercase_words(text), ""]
        ngrams = [
            tuple(tokens[max(end - self.options.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]
        num_known = sum(ngram[-1:] in self.counts for ngram in ngrams)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(ngrams),
            num_known,
            self.n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(log10(self.chance(ngram[-1:])) for ngram in ngrams), abs=1e-6
        )
        assert row.score == pytest.approx(
            sum(log10(self.chance(ngram)) for ngram in ngrams),
            abs=0.05 + len(ngrams) / 70,
        )


@given(st.lists(SIZE_STRATEGY, min_size=1), st.lists(SIZE_STRATEGY), st.data())
@settings(deadline=None, database=None)
def test_elias_fano_access_and_successor_match_sorted_array(values, targets, data):
    values, targets = np.sort(values), np.array(targets + values)
    stop = data.draw(st.integers(0, len(values)))
    start = data.draw(st.integers(0, stop))
    sequence = EliasFano(pa.scalar(EliasFano.encode(values)))
    assert (sequence[np.arange(len(values))] == values).all()
    successor_indices = sequence.successor(
        targets, np.full(len(targets), start), np.full(len(targets), stop)
    )
    assert (
        successor_indices == start + np.searchsorted(values[start:stop], targets)
    ).all()
    assert (
        unpack_matrix(pa.scalar(pack_matrix(np.stack([values, values[::-1]]))))[1]
        == values[::-1]
    ).all()


def test_memory_mapped_trie_is_compact_and_lookups_are_exact(tmp_path):
    rng = np.random.default_rng(0)
    ngrams = np.unique(rng.zipf(1.3, (3, 20_000)) % 500, axis=1)
    query_ngrams = rng.zipf(1.3, (3, 5000)) % 600
    starts = list(ngram_trie.node_starts(ngrams))
    codes = [[rng.integers(1, 256, len(level), np.uint8)] for level in starts]
    expected_codes = {
        tuple(ngrams[: n + 1, start]): code
        for n in range(3)
        for start, code in zip(starts[n], codes[n][0], strict=True)
    }
    path = tmp_path / "trie"
    path.write_bytes(ngram_trie.serialise(ngrams, codes))
    actual_codes = ngram_trie.Trie(pa.memory_map(str(path))).codes_along(query_ngrams)
    assert actual_codes.T.tolist() == [
        [expected_codes.get(tuple(ngram[:n]), 0) for n in (1, 2, 3)]
        for ngram in query_ngrams.T
    ]
    assert path.stat().st_size < 3 * len(expected_codes)


def test_large_shard_merge_and_serialisation_have_bounded_peak_memory():
    ngrams = np.random.default_rng(0).integers(0, [[300], [300], [2**20]], (3, 200_000))
    packed_batches = [
        pa.scalar(pack_matrix(np.vstack([batch, np.ones(20_000, int)])))
        for batch in np.split(ngrams, 10, axis=1)
    ]
    tracemalloc.start()
    merged_counts = language_model._merge_ngram_counts(
        map(unpack_matrix, packed_batches + packed_batches[:2]), 10**6
    )
    codes = [[], [], [merged_counts[-1].astype(np.uint8)]]
    serialised_trie = ngram_trie.serialise(merged_counts[:-1], codes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3.5 * ngrams.nbytes
    distinct_ngrams, counts = np.unique(
        np.hstack([ngrams, ngrams[:, :40_000]]), axis=1, return_counts=True
    )
    assert (merged_counts[:-1] == distinct_ngrams).all() and (
        ngram_trie.Trie(serialised_trie).codes_along(distinct_ngrams) == counts
    ).all()


def test_merged_counts_do_not_overflow_32_bits():
    packed_batch = pa.scalar(pack_matrix(np.array([[1], [2], [2**31 - 1]])))
    assert language_model._merge_ngram_counts(
        map(unpack_matrix, [packed_batch] * 3), 1
    ).tolist() == [[1], [2], [3 * (2**31 - 1)]]


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_model_across_blocks_and_shards(spark, out, order):
    rng = random.Random(order)
    rows = [
        (n, " ".join(rng.choices("aAbbbcdé", k=n % 30))) for n in range(100, 250)
    ] + EDGE_CASE_ROWS[:11]
    options = Settings(order=order, prior=1.0, shard_tokens=4000, block_bytes=500)
    docs_df = create_documents_df(
        spark, rows + rows[:5], clashing=["learn", "block", "score"]
    )
    scored_rows = language_model.train_and_score(
        docs_df, F.col("doc_id") % 4 != 0, out, options
    ).collect()
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in rows + rows[:5] if doc_id and doc_id % 4], options
    )
    assert len(scored_rows) == len(rows) + 5
    for row in scored_rows:
        reference_model.check(row, dict(rows)[row.doc_id])


def test_saved_model_scores_are_independent_of_sharding(spark, out):
    train_df = create_documents_df(
        spark, enumerate(["the cat sat on the mat"] * 20 + ["a dog sat on a log"])
    )
    test_df = create_documents_df(
        spark,
        enumerate(["the cat sat on a log", "log a on sat cat the", "unheard of", None]),
    )
    unsharded_model = language_model.train(train_df, f"{out}/whole")
    language_model.train(
        train_df, f"{out}/sharded", Settings(shard_tokens=4, block_bytes=30)
    )
    scores = collect_row_counts(
        language_model.score(test_df, unsharded_model), "doc_id", "score"
    )
    assert (
        collect_row_counts(
            language_model.score(test_df, NgramModel.load(spark, f"{out}/sharded")),
            "doc_id",
            "score",
        )
        == scores
    )
    assert dict(scores.keys())[0] > dict(scores.keys())[1] + 1


def test_train_and_score_handle_empty_input(spark, out):
    empty_model = language_model.train(create_documents_df(spark, []), out)
    assert language_model.score(
        create_documents_df(spark, [(1, "two words")]), empty_model
    ).collect() == [(1, 3, 0, 0.0, 0.0, 0)]
    assert (
        language_model.score(create_documents_df(spark, []), empty_model).collect()
        == []
    )


def test_query_excludes_held_out_fold_from_training(spark, data_dir):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference_model = ReferenceLanguageModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], Settings()
    )
    rows = language_model_scores(spark, data_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    for row in rows:
        reference_model.check(row, texts[row.doc_id])
    vocabulary = [ngram[0] for ngram in reference_model.counts if len(ngram) == 1]
    assert sum(
        reference_model.chance(("of", "the", word))
        for word in [*vocabulary, "never-seen"]
    ) == pytest.approx(1)
