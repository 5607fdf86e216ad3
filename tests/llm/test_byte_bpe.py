import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from roadtally.llm.byte_bpe import (
    SPLIT_PATTERN,
    PrefixTable,
    Vocabulary,
    apply_edits,
    decode,
    encode,
    text_encoder,
)
from roadtally.llm.queries import RANKS, byte_bpe_round_trip
from roadtally.llm.tokenizing import vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_tokenizer_edge_cases,
    collect_row_counts,
    create_documents_df,
)


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(vocabulary_file(RANKS))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_tiktoken_encoding(vocabulary).encode_ordinary


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(name):
    vocabulary = Vocabulary.from_file(vocabulary_file(name))
    rng = random.Random(0)
    tokens = [token.strip() for token in vocabulary.tokens]
    concatenated_tokens = [
        b"".join(rng.choices(tokens, k=4)).decode(errors="ignore") for _ in range(5000)
    ]
    texts = (
        generate_tokenizer_edge_cases(3000)
        + concatenated_tokens
        + [char * n for char in "a0-=. \n*é" for n in range(1, 140)]
    )
    expected = map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    assert text_encoder(vocabulary)(pa.array(texts)).to_pylist() == list(expected)


def test_incremental_encoding_matches_tiktoken_for_every_prefix(
    vocabulary, expected_ids
):
    table = PrefixTable(vocabulary)
    word = "internationalisationaaaaaaaathethethe"
    for length in [*range(len(word) + 1), 7, 20, 0]:
        assert table.encode(word[:length].encode()) == expected_ids(word[:length])


def test_encode_decode_round_trips_edge_case_rows(spark, vocabulary, expected_ids):
    docs_df = create_documents_df(
        spark, EDGE_CASE_ROWS, clashing=["token_ids", "decoded"]
    )
    assert collect_row_counts(
        decode(encode(docs_df, vocabulary), vocabulary),
        "doc_id",
        "token_ids",
        "decoded",
    ) == Counter(
        (doc_id, tuple(expected_ids(text or "")), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64],)],
        "token_ids array<int>",
    )
    decoded = [
        row.decoded for row in decode(token_ids_df.coalesce(1), vocabulary).collect()
    ]
    assert decoded == [None, b"", None, None, None, b"a"]


def test_apply_edits_matches_full_reencoding(spark, vocabulary, expected_ids):
    rng = random.Random(1)
    rows = [
        (None, None, None, "new", "new"),
        (expected_ids("walk"), None, None, "ing", "walking"),
    ]
    for text, other_text in zip(
        generate_tokenizer_edge_cases(2000),
        generate_tokenizer_edge_cases(2000)[::-1],
        strict=True,
    ):
        start = rng.randrange(len(text) + 3)
        end = start + rng.randrange(4)
        replacement = other_text[: rng.randrange(4)]
        rows.append(
            (
                expected_ids(text),
                start,
                end,
                replacement or None,
                text[:start] + replacement + text[end:],
            )
        )
    schema = "token_ids array<int>, edit_start int, edit_end int, replacement string, result string"
    for row in apply_edits(spark.createDataFrame(rows, schema), vocabulary).collect():
        assert row.token_ids == expected_ids(row.result)


def test_vocabulary_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="Token 256"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_query_hashes_token_ids_and_decoded_bytes(spark, data_dir, expected_ids):
    def build_expected_row(doc_id, text):
        token_ids = expected_ids(text or "")
        hash_inputs = " ".join(map(str, token_ids)), text or ""
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_row_counts(byte_bpe_round_trip(spark, data_dir)) == Counter(
        build_expected_row(*row) for row in rows
    )
