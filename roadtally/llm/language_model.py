"""Score documents with an interpolated n-gram model of the whole corpus, stored in sharded Elias-Fano tries.

    P(w | h) = (c(h w) + m P(w | h without its first word)) / (c(h) + m),   m = prior * c(h) ** prior_growth

This is Witten-Bell smoothing, with the number of distinct successors m estimated by Heaps' law. The base case
is an add-one unigram model with a single entry for all out-of-vocabulary words. Each node stores two terms, the
``share`` c(h w) / (c(h) + m) and the ``backoff`` m / (c + m), quantised to one byte each. No n-gram is pruned.

The model grows with the corpus, so it is never loaded on a single machine. N-grams are hash-partitioned by
their first two words, which spreads even the most frequent word across all shards. The distinct n-grams of each
document block are shuffled to their shards, either with counts for training or as lookup queries, which a
task resolves against the shard's memory-mapped file.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import ngram_trie, word_ids
from roadtally.llm.batches import lengths_to_offsets, positions_in_runs
from roadtally.llm.files import ensure_folder_uri, open_file, write_file_atomic
from roadtally.llm.layout import interim, materialize, save, shuffle_partitions
from roadtally.llm.word_ids import WordCounts, pack_matrix, unpack_matrix
from roadtally.llm.words import splitmix64
from roadtally.settings import tuned
from roadtally.sources import folders

# Codes 1 to 255 map to weights from 1 down to 1e-16, with the finest resolution near 1. Code 0 marks a missing node.
_DECADES, _STEPS = 16, 254
_WEIGHT_CODEBOOK = 10.0 ** (-_DECADES * (np.arange(_STEPS + 1) / _STEPS) ** 2)
_SHARES = np.append(0.0, _WEIGHT_CODEBOOK)
_BACKOFFS = np.append(1.0, _WEIGHT_CODEBOOK)

_TOKENS_PER_CHUNK = 32_768

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Settings:
    """Model settings. ``shard_tokens`` and ``block_bytes`` control shard and block size and do not affect scores."""

    order: int = 3
    prior: float = 8.0
    prior_growth: float = 0.75
    shard_tokens: int = 1_000_000
    block_bytes: int = 7 << 20

    def __post_init__(self) -> None:
        if self.order < 2 or self.prior <= 0:
            raise ValueError("order must be at least 2, and prior above 0")

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return the weight given to the next lower-order model for contexts with these counts."""
        mass = self.prior * np.maximum(counts, 1) ** self.prior_growth
        return mass / (counts + mass)


@dataclass(frozen=True)
class NgramModel:
    """Model metadata for tasks. ``folder`` holds the ``vocabulary``, the ``tries`` and their ``shards`` manifest."""

    folder: str
    settings: Settings
    counts: WordCounts

    @property
    def n_shards(self) -> int:
        return self.counts.n_tokens // self.settings.shard_tokens + 1

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        folders.require_path(
            spark, f"{folder}/settings.json", "a finished language model"
        )
        settings = Settings(
            **json.loads(folders.read_text_file(spark, f"{folder}/settings.json"))
        )
        return cls(
            folder, settings, WordCounts.of(spark.read.parquet(f"{folder}/vocabulary"))
        )


def train(docs: DataFrame, folder: str, settings: Settings = Settings()) -> NgramModel:
    """Train on the full ``text`` of every row and write the model to a new folder."""
    with _training_context(docs, F.lit(True), folder, settings) as (model, _):
        return model


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``train_tokens`` per input row.

    Tokens are the words, with A-Z lowercased, plus one end-of-sequence (EOS) token; a null text has only EOS.
    ``score`` is their log10 probability, and ``base_score`` is the same under the unigram model alone. Both are
    0 if the training set was empty. Null and duplicate ids are preserved, and other columns are ignored.
    """
    spark = docs.sparkSession
    with tuned(spark, {}), folders.scratch_folder(spark, "corpus") as path:
        with interim(
            word_ids.tokenize_into_blocks(
                docs, F.lit(False), model.settings.block_bytes
            ),
            "blocks",
        ) as blocks:
            corpus = _save_corpus(blocks, model, path)
        return _score_corpus(corpus, model)


def train_and_score(
    docs: DataFrame, learn: Column, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """``train`` on the rows where ``learn`` is true and ``score`` all rows, reading the texts only once."""
    with _training_context(docs, learn, folder, settings) as (model, corpus):
        return _score_corpus(corpus, model)


@contextmanager
def _training_context(
    docs: DataFrame, learn: Column, folder: str, settings: Settings
) -> Iterator[tuple[NgramModel, DataFrame]]:
    spark = docs.sparkSession
    with tuned(spark, {}), folders.scratch_folder(spark, "corpus") as path:
        with interim(
            word_ids.tokenize_into_blocks(docs, learn, settings.block_bytes), "blocks"
        ) as blocks:
            vocabulary = word_ids.write_vocabulary(blocks, f"{folder}/vocabulary")
            model = NgramModel(folder, settings, WordCounts.of(vocabulary))
            corpus = _save_corpus(blocks, model, path)
        _write_tries(corpus, model)
        folders.write_text_file(
            spark, f"{folder}/settings.json", json.dumps(asdict(settings))
        )
        yield model, corpus


def _save_corpus(blocks: DataFrame, model: NgramModel, path: str) -> DataFrame:
    known_words = word_ids.look_up_words(
        blocks, blocks.sparkSession.read.parquet(f"{model.folder}/vocabulary")
    )
    return save(word_ids.with_word_ids(blocks, known_words, model.counts.n_words), path)


class _TokenBlock:
    """Concatenated tokens of consecutive documents. Each EOS token is also the start token of the next document."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.id = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.learn = np.repeat(
            row["learn"][0].values.to_numpy(zero_copy_only=False), self.lengths
        )
        (self.tokens,) = unpack_matrix(row["tokens"][0])

    def routed_grams(self, model: NgramModel) -> list[np.ndarray]:
        """Return the shard and word ids of the n-gram starting one position before each token, padded with EOS."""
        eos_id = self.tokens[-1]
        ids = [np.roll(self.tokens, 1), self.tokens]
        for offset in range(1, model.settings.order - 1):
            ids.append(
                np.where(ids[-1] == eos_id, eos_id, np.roll(self.tokens, -offset))
            )
        shards = np.empty(len(self.tokens), np.int32)
        for chunk in _iter_token_slices(len(shards)):
            first, second = (
                token_ids[chunk].astype(np.uint64) for token_ids in ids[:2]
            )
            shards[chunk] = splitmix64(splitmix64(first) + second) % model.n_shards
        return [shards, *ids]


def _iter_token_slices(n_tokens: int) -> Iterator[slice]:
    """Yield slices for processing tokens in chunks, which keeps temporary arrays small."""
    return (
        slice(start, start + _TOKENS_PER_CHUNK)
        for start in range(0, n_tokens, _TOKENS_PER_CHUNK)
    )


def _sort_distinct(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct composite key, in ascending key order, and the dense rank of every entry."""
    composite_key = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        radix = int(key.max()) + 1
        if (int(composite_key.max()) + 1) * radix >= 2**63:
            _rank_in_place(composite_key)
        composite_key *= radix
        composite_key += key
    return _rank_in_place(composite_key), composite_key


def _rank_in_place(values: np.ndarray) -> np.ndarray:
    """Replace non-negative values with their dense ranks, and return the index of one occurrence of each rank."""
    order = values.argsort()
    is_new = np.empty(len(values), bool)
    last_value = -1
    last_rank = -1
    for chunk in _iter_token_slices(len(values)):
        sorted_values = values[order[chunk]]
        is_new[chunk] = np.diff(sorted_values, prepend=last_value) > 0
        values[order[chunk]] = ranks = last_rank + is_new[chunk].cumsum()
        last_value = sorted_values[-1]
        last_rank = ranks[-1]
    return order[is_new]


def _partition_ngrams(
    corpus: DataFrame, model: NgramModel, to_learn: bool
) -> DataFrame:
    """Return distinct n-grams per block and shard. With ``to_learn``, keep training n-grams and add a counts row."""

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from _build_shard_batches(
                    _TokenBlock(batch.slice(row_index, 1)), model, to_learn
                )

    return corpus.mapInArrow(shard_batches, "block bigint, shard bigint, grams binary")


def _build_shard_batches(
    block: _TokenBlock, model: NgramModel, to_learn: bool
) -> list[pa.RecordBatch]:
    keys = [key[block.learn] if to_learn else key for key in block.routed_grams(model)]
    if not len(keys[0]):
        return []
    unique_idx, ranks = _sort_distinct(keys)
    counts = [np.bincount(ranks)] if to_learn else []
    shards, sizes = np.unique(keys[0][unique_idx], return_counts=True)
    ngrams = [
        pack_matrix(
            np.stack(
                [key[unique_idx[a:b]] for key in keys[1:]]
                + [row[a:b] for row in counts]
            )
        )
        for a, b in pairwise(lengths_to_offsets(sizes))
    ]
    return [
        pa.record_batch(
            {
                "block": np.full(len(shards), block.id),
                "shard": shards.astype(int),
                "grams": ngrams,
            }
        )
    ]


def _write_tries(corpus: DataFrame, model: NgramModel) -> None:
    uri = ensure_folder_uri(corpus.sparkSession, f"{model.folder}/tries")

    def write_trie(
        shard: int, records: Iterator[tuple[int, int, np.ndarray]]
    ) -> pa.RecordBatch:
        ngram_counts = _merge_ngram_counts(
            (ngrams for _, _, ngrams in records), model.settings.shard_tokens
        )
        content = ngram_trie.serialise(
            ngram_counts[:-1], _node_codes(ngram_counts[:-1], ngram_counts[-1], model)
        )
        write_file_atomic(uri, _trie_name(shard), content)
        return pa.record_batch(
            {
                "shard": [shard],
                "n_grams": [ngram_counts.shape[1]],
                "n_bytes": [content.size],
            }
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        return (
            write_trie(shard, records) for shard, records in _group_by_shard(batches)
        )

    sharded = _repartition_round_robin(
        _partition_ngrams(corpus, model, to_learn=True), F.col("shard"), model.n_shards
    )
    save(
        sharded.mapInArrow(
            write_partition, "shard bigint, n_grams bigint, n_bytes bigint"
        ),
        f"{model.folder}/shards",
    )


def _repartition_round_robin(
    df: DataFrame, partition_key: Column, n_keys: int
) -> DataFrame:
    """Assign integer keys to partitions round-robin, which balances them better than hash partitioning."""
    n_partitions = min(n_keys, shuffle_partitions(df.sparkSession))
    return df.repartitionById(
        n_partitions, (partition_key % n_partitions).cast("int")
    ).sortWithinPartitions("shard")


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple[int, int, np.ndarray]]]]:
    records = (
        (shard.as_py(), block.as_py(), unpack_matrix(ngrams))
        for batch in batches
        for shard, block, ngrams in zip(
            batch["shard"], batch["block"], batch["grams"], strict=True
        )
    )
    return groupby(records, lambda record: record[0])


def _trie_name(shard: int) -> str:
    return f"{shard:08d}.arrow"


def _merge_ngram_counts(
    partial_counts: Iterator[np.ndarray], merge_threshold: int
) -> np.ndarray:
    """Sum counts per n-gram incrementally, so that n-grams repeated across blocks do not accumulate in memory."""

    def merge(parts: list[np.ndarray]) -> np.ndarray:
        stacked = np.hstack(parts)
        parts.clear()
        unique_idx, ranks = _sort_distinct(list(stacked[:-1]))
        totals = np.bincount(ranks, stacked[-1])
        merged = stacked.take(unique_idx, axis=1).astype(
            np.int64 if totals.max() >= 2**31 else stacked.dtype, copy=False
        )
        merged[-1] = totals
        return merged

    buffer, n_unmerged = [], 0
    for block_counts in partial_counts:
        if n_unmerged >= merge_threshold:
            buffer, n_unmerged = [merge(buffer)], 0
        buffer.append(block_counts)
        n_unmerged += block_counts.shape[1]
    return merge(buffer)


def _node_codes(
    ngrams: np.ndarray, counts: np.ndarray, model: NgramModel
) -> list[list[np.ndarray]]:
    """Return the quantised share and backoff weights for each trie level.

    Unigrams need no codes because their exact counts are available. Highest-order n-grams need no backoff
    because they are never a context.
    """
    levels = list(ngram_trie.node_starts(ngrams))
    codes = [[]]
    context_counts = model.counts[ngrams[0, levels[0]]]
    for context_starts, starts in pairwise(levels):
        totals = np.add.reduceat(counts, starts)
        share_per_count = (1 - model.settings.backoff(context_counts)) / context_counts
        shares = (
            totals
            * share_per_count[np.searchsorted(context_starts, starts, "right") - 1]
        )
        codes.append(
            [_quantise(shares)]
            + (
                []
                if starts is levels[-1]
                else [_quantise(model.settings.backoff(totals))]
            )
        )
        context_counts = totals
    return codes


def _quantise(weights: np.ndarray) -> np.ndarray:
    return (
        1 + np.rint(_STEPS * np.sqrt(np.clip(-np.log10(weights) / _DECADES, 0, 1)))
    ).astype(np.uint8)


def _look_up(corpus: DataFrame, model: NgramModel) -> DataFrame:
    """Look up the codes along each distinct n-gram, per block and shard. Only one row per trie file is broadcast."""
    spark = corpus.sparkSession
    uri = ensure_folder_uri(spark, f"{model.folder}/tries")

    def look_up_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, records in _group_by_shard(batches):
            with open_file(uri, _trie_name(shard)) as source:
                trie = ngram_trie.Trie(source)
                for _, block, ngrams in records:
                    codes = pack_matrix(trie.codes_along(ngrams))
                    yield pa.record_batch(
                        {"block": [block], "shard": [shard], "codes": [codes]}
                    )

    stored_shards = F.broadcast(
        spark.read.parquet(f"{model.folder}/shards").select("shard")
    )
    queries = _partition_ngrams(corpus, model, to_learn=False).join(
        stored_shards, "shard", "semi"
    )
    # Salt the shard key so that several tasks read each shard when a small model scores a large corpus.
    tasks_per_shard = -(-shuffle_partitions(spark) // model.n_shards)
    salted_key = F.col("shard") * tasks_per_shard + F.pmod(
        F.xxhash64("block"), F.lit(tasks_per_shard)
    )
    partitioned = _repartition_round_robin(
        queries, salted_key, model.n_shards * tasks_per_shard
    )
    return partitioned.mapInArrow(
        look_up_codes, "block bigint, shard bigint, codes binary"
    )


def _score_corpus(corpus: DataFrame, model: NgramModel) -> DataFrame:
    def score_block(row: pa.Table, lookup_results: pa.Table) -> pa.Table:
        block = _TokenBlock(row)
        return _score_tokens(
            block, _codes_per_token(block, lookup_results, model), model
        )

    n_partitions = shuffle_partitions(corpus.sparkSession)
    grouped = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (corpus, _look_up(corpus, model))
    )
    blocks, lookup_results = grouped
    scores = materialize(
        blocks.cogroup(lookup_results).applyInArrow(score_block, _SCORES_SCHEMA),
        "scores",
    )
    return scores.withColumn(
        "train_tokens", F.lit(model.counts.n_tokens).cast("bigint")
    )


def _codes_per_token(
    block: _TokenBlock, lookup_results: pa.Table, model: NgramModel
) -> np.ndarray:
    """Map lookup results back to tokens. Results preserve query order, so they need not include the n-grams."""
    keys = block.routed_grams(model)
    unique_idx, ranks = _sort_distinct(keys)
    codes = np.zeros((2 * model.settings.order - 3, len(unique_idx)), np.uint8)
    starts = np.searchsorted(keys[0][unique_idx], lookup_results["shard"].to_numpy())
    for start, shard_codes in zip(
        starts, map(unpack_matrix, lookup_results["codes"]), strict=True
    ):
        codes[:, start : start + shard_codes.shape[1]] = shard_codes
    return codes.take(ranks, axis=1)


def _score_tokens(block: _TokenBlock, codes: np.ndarray, model: NgramModel) -> pa.Table:
    """Sum token scores per document. ``codes`` rows are the bigram share, then backoff and share per higher order."""
    counts = model.counts[block.tokens]
    doc_positions = positions_in_runs(block.lengths)
    terms = {
        "n_known": counts > 0,
        "base_score": np.empty(len(counts)),
        "score": np.empty(len(counts)),
    }
    for chunk in _iter_token_slices(len(counts)):
        token_idx = np.arange(*chunk.indices(len(counts)))
        unigram_prob = (counts[chunk] + 1) / (
            model.counts.n_tokens + model.counts.n_words + 1
        )
        prob = (
            _SHARES[codes[0, chunk]]
            + model.settings.backoff(counts[token_idx - 1]) * unigram_prob
        )
        for lag in range(1, model.settings.order - 1):
            lagged_codes = codes[2 * lag - 1 : 2 * lag + 1].take(
                token_idx - lag, axis=1, mode="wrap"
            )
            backoff_code, share_code = lagged_codes * (doc_positions[chunk] >= lag)
            prob = _SHARES[share_code] + _BACKOFFS[backoff_code] * prob
        terms["base_score"][chunk], terms["score"][chunk] = np.log10(
            unigram_prob
        ), np.log10(np.minimum(prob, 1))

    sums = {
        name: np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])
        for name, values in terms.items()
    }
    return pa.table({"doc_id": block.doc_ids, "n_tokens": block.lengths, **sums})
