import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from roadtally.llm import tokenizing
from roadtally.llm.packing import pack
from roadtally.llm.queries import packed_sequences, stored_token_ids
from roadtally.llm.token_files import FileLayout, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_tokenizer_edge_cases,
    collect_row_counts,
    create_documents_df,
    sort_by_id,
    get_physical_plan,
    generate_text,
)


def compute_token_checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def build_expected_stream(rows, encode, eos_id):
    encoded = [(doc_id, (*encode(text), eos_id)) for doc_id, text in sort_by_id(rows)]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(encoded, offsets, strict=False)
    ]


def build_expected_chunks(rows, encode, max_length):
    chunks = []
    for doc_id, _, num_tokens, ids in build_expected_stream(rows, encode, 1):
        start = 0
        while start < num_tokens:
            length = min(max_length, 2 ** ((num_tokens - start).bit_length() - 1))
            chunks.append(
                (doc_id, start, length, num_tokens, ids[start : start + length])
            )
            start += length
    return [
        (*chunk[:4], sequence_id, 0, chunk[4])
        for sequence_id, chunk in enumerate(sorted(chunks, key=lambda c: -c[2]))
    ]


def test_chunked_encoding_matches_full_text_encoding(
    tokenizer_path, library_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 100_000)
    encode = tokenizing.library_encoder(Path(tokenizer_path).read_text())
    texts = generate_tokenizer_edge_cases(3000) + EDGE_CASE_TEXTS[1:]
    text_array = pa.array(texts)
    actual = [
        ids
        for start in range(0, len(texts), 250)
        for ids in encode(text_array[start : start + 250]).to_pylist()
    ]
    assert actual == [library_ids(text) for text in texts]
    assert encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokenizing.vocabulary_file("word_bpe_49k.json")
    text = "It's  A Test, twice."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert tokenizing.library_encoder(Path(path).read_text())(
        pa.array([text])
    ).to_pylist() == [expected]


@pytest.mark.parametrize(
    ("encoding", "codec"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_token_ids_in_order_with_configured_layout(
    spark, out, tokenizer_path, library_ids, encoding, codec
):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 200)) for n in range(100, 500)]
    layout = FileLayout(encoding, row_group_bytes=30_000, page_rows=16)
    write_token_files(
        create_documents_df(spark, rows, clashing=["shard", "start"]),
        out,
        tokenizer_path,
        0,
        layout,
        shards=3,
    )
    expected = build_expected_stream(rows, library_ids, 0)
    stored_df = read_token_files(spark, out)
    assert collect_row_counts(stored_df) == Counter(expected)

    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(out, "documents").glob("*.parquet"))
    ]
    assert [
        tuple(ids) for file in files for ids in file.read()["token_ids"].to_pylist()
    ] == [e[3] for e in expected]
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    doc_id_metadata, *_, token_metadata = map(
        files[1].metadata.row_group(0).column, range(5)
    )
    assert (
        codec in token_metadata.encodings
        and token_metadata.has_offset_index
        and doc_id_metadata.has_column_index
    )

    plan = get_physical_plan(stored_df.filter("doc_id = 123").select("start"))
    assert "EqualTo(doc_id,123)" in plan and "token_ids" not in plan


@pytest.mark.parametrize(("longest", "shards"), [(2048, 1), (8, 5)])
def test_pack_splits_documents_into_power_of_two_chunks(
    spark, out, tokenizer_path, library_ids, longest, shards
):
    rows = EDGE_CASE_ROWS + [
        (100 + n, " the" * n) for n in (6, 7, 8, 2046, 2047, 2048, 4095)
    ]
    chunks_df = pack(
        create_documents_df(spark, rows, clashing=["length", "shard"]),
        out,
        tokenizer_path,
        1,
        longest,
        shards,
    )
    assert collect_row_counts(chunks_df) == Counter(
        build_expected_chunks(rows, library_ids, longest)
    )
    assert Path(out, "pieces", f"length={longest}").is_dir()


def test_handles_empty_input_and_rejects_invalid_max_length(spark, out, tokenizer_path):
    empty_df = create_documents_df(spark, [])
    write_token_files(empty_df, f"{out}/tokens", tokenizer_path, 0)
    assert read_token_files(spark, f"{out}/tokens").collect() == []
    assert pack(empty_df, f"{out}/packed", tokenizer_path, 1).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack(empty_df, out, tokenizer_path, 1, max_length=1000)


def test_queries_return_offsets_and_checksums_for_all_documents(
    spark, data_dir, library_ids
):
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    stream = build_expected_stream(rows, library_ids, 0)
    chunks = build_expected_chunks(rows, library_ids, 2048)
    assert collect_row_counts(stored_token_ids(spark, data_dir)) == Counter(
        (*doc[:3], compute_token_checksum(doc[3])) for doc in stream
    )
    assert collect_row_counts(packed_sequences(spark, data_dir)) == Counter(
        (*c[:3], compute_token_checksum(c[6]), *c[3:6]) for c in chunks
    )
