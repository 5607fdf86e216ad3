import random
import re
from collections import Counter

from pyspark.sql import functions as F

from roadtally.llm.quality_rules import Rule, apply_rules, passes_rules
from roadtally.llm.queries import quality_rule_results
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "A\r\n", "#é ", "\n \n"]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    result_df = apply_rules(
        create_documents_df(spark, rows, clashing=["N_WORDS", "kept", "words"])
    )
    assert collect_row_counts(result_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    assert (
        result_df.columns[:3] == ["doc_id", "text", "kept"]
        and result_df.first()["words"] == "other"
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text(1, 200)
    words = split_words(clean_text)
    lines = [" ".join(words[i : i + 10]) for i in range(0, 200, 10)]
    cases = {
        (): clean_text,
        ("length",): "one of nine words is not quite the minimum",
        ("repetition",): f"{clean_text} {' '.join(words[:40])}",
        ("word_length",): " ".join(
            word * 4 if len(word) > 4 else word for word in words
        ),
        ("symbols",): " ".join(word + "#" if len(word) > 4 else word for word in words),
        ("capitals",): clean_text.upper(),
        ("stop_words",): " ".join(word for word in words if len(word) > 4),
        ("duplicate_lines",): "\n".join(
            [clean_text, *(f"menu{n}" for n in "1231322113312")]
        ),
        ("bullet_lines",): "\n".join(f" - {line}" for line in lines),
        ("ellipsis_lines",): "\n".join(f"{line} ... \r" for line in lines),
    }
    docs_df = create_documents_df(spark, enumerate(cases.values()))
    assert collect_row_counts(
        apply_rules(docs_df), "doc_id", "broken_rules", "kept"
    ) == Counter(
        (doc_id, violations, not violations) for doc_id, violations in enumerate(cases)
    )
    assert collect_row_counts(docs_df.filter(passes_rules())) == Counter(
        [(0, clean_text)]
    )


def test_bounds_are_inclusive_and_short_texts_can_be_exempt(spark):
    rules = [Rule("symbols", "n_symbols", "n_words", high=0.2, from_words=2)]
    docs_df = create_documents_df(
        spark, enumerate(["# b c d e", "# b c d", "###", None])
    )
    assert dict(apply_rules(docs_df, rules).select("doc_id", "kept").collect()) == {
        0: True,
        1: False,
        2: True,
        3: True,
    }
    assert (
        docs_df.filter(passes_rules([])).count()
        == apply_rules(docs_df, []).filter("kept").count()
        == 4
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    assert apply_rules(create_documents_df(spark, [])).count() == 0
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF2062")).cast("string").alias("text")
    )
    assert apply_rules(invalid_utf8_df).select("n_words", "word_chars").first() == (
        2,
        3,
    )


def test_query_results_agree_with_quality_labels(spark, data_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = (
        quality_rule_results(spark, data_dir)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == row.quality
        for row in rows
        if row.quality is not None and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
