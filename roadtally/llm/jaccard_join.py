"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Compute PartEnum signatures for the representatives and count their frequencies. A set with too many
   unique signatures cannot match any other set, which prunes most documents.
3. Assign each remaining set to the buckets of its rarest signatures, so that common passages do not
   generate candidate pairs. Buckets with the same minimum document id are merged.
4. Split buckets into blocks of bounded size. Each task compares two blocks exactly and returns each member's
   link count and smallest connected id instead of the pairs. Connected components are computed from these.

Counting links requires comparing every pair of blocks in a bucket, unless their members are first proven to
form a clique. Computing only the classes does not: an initial linear pass connects a large group of
near-duplicates. In both cases, only the members outside the group are then compared with all members.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm import cliques
from roadtally.llm.batches import flatten_lists, split_batches, stack_lists
from roadtally.llm.components import connected_components
from roadtally.llm.expressions import text_or_empty
from roadtally.llm.layout import filter_by_keys, materialize, save, shuffle_partitions
from roadtally.llm.partenum import BAND_MASK, PartEnum
from roadtally.llm.words import split_lowercase_words, splitmix64
from roadtally.operators.skew import skew_join
from roadtally.settings import tuned
from roadtally.sources.folders import scratch_folder

_ROW_KEY = ["doc_id", "text_hash"]
_BLOCK_SHINGLES = 500_000
_COLUMNS_PER_CHUNK = 4096

# Buckets with up to two blocks are always compared in full, so only larger ones can skip comparisons.
_IS_LARGE = "blocks > 2"


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    block_docs: int = 256,
    prove_cliques: bool = False,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``percent`` (no false negatives).

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and, if ``count_links`` is set, ``n_links`` (the number of other documents linked to it,
    including exact duplicates).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a single
    shingle; a null or blank text has no links. Rows are deduplicated by id, keeping the text with the most
    shingles. Rows with a null id are dropped, and other columns are ignored. ``block_docs`` controls the
    block size and does not affect the result.

    ``prove_cliques`` does not affect the result either. At the cost of three more intermediate tables, it
    counts the links among very similar documents in linear rather than quadratic time.
    """
    spark = docs.sparkSession
    scheme = PartEnum(percent)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )
    with tuned(spark, {}), scratch_folder(spark, "similarity") as folder:
        rows = save(_summarise_shingle_sets(texts, shingle_words), f"{folder}/rows")
        members = _deduplicate_by_id(rows)
        classes = save(_group_identical_sets(members), f"{folder}/classes")
        duplicate_keys = rows.select(_ROW_KEY).join(classes, _ROW_KEY, "anti")
        signatures = _compute_signatures(
            filter_by_keys(texts, duplicate_keys, "anti"), shingle_words, scheme
        )
        signature_counts = save(_count_signatures(signatures), f"{folder}/tallies")

        probes = save(
            _remaining_probes(classes, signature_counts, scheme), f"{folder}/probing"
        )
        candidates = filter_by_keys(texts, probes.select(_ROW_KEY).distinct(), "semi")
        candidates = save(
            _repartition_and_deduplicate(candidates), f"{folder}/candidates"
        )
        buckets = save(
            _assign_buckets(
                _compute_signatures(candidates, shingle_words, scheme),
                signature_counts,
                probes,
            ),
            f"{folder}/buckets",
        )
        build_sets = partial(_build_shingle_sets, width=shingle_words)
        compare = partial(_links, sets=build_sets(candidates), percent=percent)

        blocks = _assign_blocks(_explode_buckets(buckets), block_docs)
        if count_links and prove_cliques:
            blocks = save(blocks, f"{folder}/blocks")
            clique_members = _find_clique_members(
                blocks.filter(_IS_LARGE),
                candidates,
                build_sets,
                percent,
                f"{folder}/cliques",
            )
            links = _find_links_with_cliques(
                blocks, clique_members, compare, block_docs
            )
        else:
            links = compare(
                blocks.withColumn("open", F.col("blocks") if count_links else F.lit(1))
            )
        links = save(links, f"{folder}/links")
        components = connected_components(
            links.select("doc_id", "relative"), f"{folder}/components"
        )
        if not count_links and (large_buckets := blocks.filter(_IS_LARGE)).count():
            reblocked = save(
                _reblock_unmerged_buckets(large_buckets, components, block_docs),
                f"{folder}/outsiders",
            )
            edges = components.union(compare(reblocked).select("doc_id", "relative"))
            components = connected_components(edges, f"{folder}/all-components")
        labelled = _label_documents(members, classes, links, components)
        return materialize(
            labelled if count_links else labelled.drop("n_links"), "similarity-classes"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each similarity class, and deduplicate rows by id and text."""
    classes = similarity_classes(docs, shingle_words, percent, count_links=False)
    duplicate_ids = classes.filter("doc_id != component_id").select("doc_id")
    return (
        docs.join(duplicate_ids, "doc_id", "anti")
        .dropDuplicates(["doc_id", "text"])
        .select(docs["*"])
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_lowercase_words(texts)
    lengths = np.diff(words.bounds)
    # Zero-pad every text so that a short one still yields a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return [
        _sorted_unique(hashes[start : start + n].view(np.int64))
        for start, n in zip(starts, counts, strict=True)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _summarise_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            summary = {
                "n_shingles": [len(s) for s in sets],
                "set_hash": [xxhash.xxh3_128_digest(s) for s in sets],
            }
            yield pa.record_batch({name: batch[name] for name in _ROW_KEY} | summary)

    return texts.mapInArrow(
        summarise_batches,
        "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash binary",
    )


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = stack_lists(shingle_sets(batch["text"], width))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": sets})

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _compute_signatures(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signatures = [
                scheme.signatures(s) if len(s) else s
                for s in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "signatures": stack_lists(signatures)}
            )

    doc_signatures = texts.mapInArrow(
        generate_signatures, "doc_id bigint, signatures array<bigint>"
    )
    return doc_signatures.select("doc_id", F.explode("signatures").alias("signature"))


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    largest_set = F.max(F.struct("n_shingles", "text_hash", "set_hash")).alias("row")
    return rows.groupBy("doc_id").agg(largest_set).select("doc_id", "row.*")


def _repartition_and_deduplicate(texts: DataFrame) -> DataFrame:
    return texts.repartition(
        shuffle_partitions(texts.sparkSession), "doc_id"
    ).dropDuplicates(["doc_id"])


def _group_identical_sets(members: DataFrame) -> DataFrame:
    """Return the lowest-id document and the number of ``copies`` for each non-empty shingle set."""
    min_doc = F.min("doc_id").alias("doc_id"), F.min_by("text_hash", "doc_id").alias(
        "text_hash"
    )
    return (
        members.filter("n_shingles > 0")
        .groupBy("set_hash", "n_shingles")
        .agg(*min_doc, F.count("*").alias("copies"))
    )


def _count_signatures(signatures: DataFrame) -> DataFrame:
    """Count shared and unique signatures, shuffling the full set of signatures only once.

    Each shared ``signature`` gets a row with its minimum document id and its document ``count``. Rows with
    a null signature hold the ``count`` of unique signatures per document and band.
    """
    doc_counts = signatures.groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
    )
    band = F.col("signature").bitwiseAND(BAND_MASK).cast("int").alias("band")
    shared_signature = F.when(F.col("count") > 1, F.col("signature")).alias("signature")
    return doc_counts.groupBy("doc_id", band, shared_signature).agg(
        F.sum("count").alias("count")
    )


def _remaining_probes(
    classes: DataFrame, signature_counts: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Keep sets with probes left after subtracting their unique signatures, which rank rarest but never match."""
    unique_counts = signature_counts.filter("signature IS NULL").select(
        "doc_id", "band", "count"
    )
    return (
        classes.select(
            *_ROW_KEY,
            "n_shingles",
            "copies",
            F.inline(scheme.bands(F.col("n_shingles"))),
        )
        .join(unique_counts, ["doc_id", "band"], "left")
        .withColumn("probes", F.col("probes") - F.coalesce("count", F.lit(0)))
        .filter("probes > 0")
        .drop("count")
    )


def _assign_buckets(
    signatures: DataFrame, signature_counts: DataFrame, probes: DataFrame
) -> DataFrame:
    """Assign each candidate its ``buckets``, each keyed by the minimum document id of a signature."""
    shared_signatures = signature_counts.filter(
        "signature IS NOT NULL"
    ).withColumnRenamed("doc_id", "bucket")
    rarity_window = Window.partitionBy("doc_id", "band").orderBy("count", "signature")
    return (
        signatures.join(shared_signatures, "signature")
        .withColumn("rarity", F.row_number().over(rarity_window))
        .join(probes, ["doc_id", "band"])
        .filter("rarity <= probes")
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _explode_buckets(buckets: DataFrame) -> DataFrame:
    """Return one row per candidate and ``bucket``, with the candidate's lower bucket ids in ``earlier``."""
    entries = buckets.withColumn("bucket", F.explode("buckets"))
    return entries.withColumn(
        "earlier", F.filter("buckets", lambda bucket: bucket < F.col("bucket"))
    ).drop("buckets")


def _padded_shingle_count(block_docs: int) -> Column:
    """Sum a group's shingle counts, with a per-document minimum so that ``block_docs`` small documents fill a block."""
    return F.sum(F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // block_docs))).alias(
        "load"
    )


def _assign_blocks(entries: DataFrame, block_docs: int) -> DataFrame:
    """Hash each member to a ``block`` out of its bucket's ``blocks``, dropping single-member buckets."""
    n_blocks = F.when(
        F.count("*") > 1, F.ceil(_padded_shingle_count(block_docs) / _BLOCK_SHINGLES)
    )
    block_counts = entries.groupBy("bucket").agg(n_blocks.alias("blocks")).dropna()
    return skew_join(entries, block_counts, "bucket").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")
    )


def _find_clique_members(
    large_buckets: DataFrame,
    texts: DataFrame,
    build_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    folder: str,
) -> DataFrame:
    """Return the documents close enough to their clique's centre, which is a majority vote over block 0.

    A document is only a candidate for the ``clique`` keyed by its largest bucket.
    """

    def with_shingles(rows: DataFrame) -> DataFrame:
        return rows.join(build_sets(texts.join(rows, "doc_id", "semi")), "doc_id")

    largest = F.min_by(
        F.struct(F.col("bucket").alias("clique"), "block"),
        F.struct(-F.col("blocks"), "bucket"),
    )
    assigned = (
        large_buckets.groupBy("doc_id", "copies")
        .agg(largest.alias("home"))
        .select("doc_id", "copies", "home.*")
    )
    candidates = save(assigned, f"{folder}/applicants")
    centres = cliques.compute_majority_centres(
        with_shingles(candidates.filter("block = 0"))
    )
    return save(
        cliques.filter_near_centre(
            with_shingles(candidates.drop("block")), centres, percent
        ),
        f"{folder}/members",
    )


def _find_links_with_cliques(
    blocks: DataFrame,
    members: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    block_docs: int,
) -> DataFrame:
    """Return all links, skipping pairwise comparison for those within a clique."""
    clique_links = cliques.build_clique_links(members)
    # Treat a member's clique as an earlier bucket so that no bucket double-counts the links within it.
    earlier = F.expr("array_union(earlier, array_compact(array(clique)))")
    tagged = blocks.join(
        members.select("doc_id", "clique"), "doc_id", "left"
    ).withColumn("earlier", earlier)
    components = clique_links.selectExpr("doc_id AS node", "relative AS component")
    small_buckets = tagged.filter(f"NOT {_IS_LARGE}").withColumn("open", F.lit(1))
    return compare(
        _reblock_unmerged_buckets(
            tagged.filter(_IS_LARGE), components, block_docs
        ).unionByName(small_buckets)
    ).unionByName(clique_links)


def _reblock_unmerged_buckets(
    large_buckets: DataFrame, components: DataFrame, block_docs: int
) -> DataFrame:
    """Reassign blocks in multi-component buckets. The ``open`` blocks hold members outside the largest component."""
    entries = large_buckets.drop("blocks", "block")
    labelled = entries.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = labelled.groupBy("bucket", "component").agg(
        _padded_shingle_count(block_docs)
    )
    block_counts = component_sizes.groupBy("bucket").agg(
        F.expr("max(struct(load, component)).component AS largest"),
        F.expr(f"ceil((sum(load) - max(load)) / {_BLOCK_SHINGLES}) AS open"),
        F.expr(f"ceil(max(load) / {_BLOCK_SHINGLES}) AS settled"),
    )
    block_expr = "if(component = largest, open + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), open))"
    unmerged = skew_join(labelled, block_counts.filter("open > 0"), "bucket")
    return unmerged.selectExpr(
        *entries.columns, "open", "open + settled AS blocks", f"{block_expr} AS block"
    )


def _links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find links by comparing a bucket's first ``open`` blocks with all its blocks, and every block with itself."""
    paired_blocks_expr = "if(block < open, sequence(0, blocks - 1), array_append(sequence(0L, open - 1), block))"
    replicated = (
        blocks.join(sets, "doc_id")
        .withColumn("other", F.explode(F.expr(paired_blocks_expr)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .select(
            "bucket",
            "left",
            "right",
            "block",
            "doc_id",
            "copies",
            "earlier",
            "shingles",
        )
    )

    def compare(members: pa.Table) -> pa.Table:
        return _compare_blocks(members.sort_by("doc_id"), percent)

    pair_keys = ("bucket", "left", "right")
    partitioned = replicated.repartition(
        shuffle_partitions(sets.sparkSession), *pair_keys
    )
    return partitioned.groupBy(*pair_keys).applyInArrow(
        compare, "doc_id bigint, relative bigint, n_links bigint"
    )


def _compare_blocks(members: pa.Table, percent: int) -> pa.Table:
    """Compare two blocks, skipping pairs that share an ``earlier`` bucket so that each link is counted once."""
    ids, copies, block = (
        members[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block == members[side][0].as_py()) for side in ("left", "right")
    )
    shingles, offsets = flatten_lists(members["shingles"])
    sizes = np.diff(offsets)

    adjacency = np.zeros((len(ids), len(ids)), bool)
    pair_mask = (
        _intersection_sizes(*flatten_lists(members["earlier"]), left, right) == 0
    ) & (left[:, None] != right)
    if pair_mask.any():
        overlap = _intersection_sizes(shingles, offsets, left, right)
        adjacency[np.ix_(left, right)] = pair_mask & (
            100 * overlap >= percent * (sizes[left, None] + sizes[right] - overlap)
        )
        adjacency |= adjacency.T
    result = {
        "doc_id": ids,
        "relative": ids[_local_components(adjacency)],
        "n_links": adjacency @ copies,
    }
    return pa.table(
        {name: values[result["n_links"] > 0] for name, values in result.items()}
    )


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the values each ``left`` set shares with every other ``right`` set, using indicator matrix products."""
    order = np.argsort(values)
    sorted_values = values[order]
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
    equals_previous = np.zeros(len(values), bool)
    equals_previous[1:] = sorted_values[1:] == sorted_values[:-1]
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    overlap = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        indicator = np.zeros(
            (len(offsets) - 1, min(n_columns - start, _COLUMNS_PER_CHUNK)), np.float32
        )
        indicator[set_ids[chunk], columns[chunk] - start] = 1
        overlap += (indicator[left] @ indicator[right].T).astype(np.int64)
    return overlap


def _local_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _label_documents(
    members: DataFrame, classes: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    labels = (
        classes.join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "set_hash",
            "nvl(component, doc_id) AS component_id",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
    )
    return members.join(labels, "set_hash", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
    )
