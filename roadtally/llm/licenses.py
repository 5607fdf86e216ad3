"""Detect license texts and notices using the Dice coefficient of word bigrams.

A notice is usually a small part of its document, so three kinds of passage are compared:

- every line;
- every region with a high density of template bigrams, regardless of line breaks;
- every span with the same first and last bigram as a template, which separates adjacent licenses.

The templates are literals in the query plan, so the job is a single scan with no join, shuffle or Python UDF.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.expressions import let, sequence_from_one, text_or_empty
from roadtally.llm.license_texts import TEMPLATES

# A dense region ends when more than this many consecutive bigrams appear in no template.
_MAX_GAP = 6
# Maximum span length as a multiple of the template length.
_MAX_SPAN_RATIO = 2
_TERM_PATTERN = r"[\p{L}\p{N}]+"
_TEMPLATE_TYPE = "struct<license string, bigrams array<bigint>, opening bigint, closing bigint, reach int>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match the ``text`` column against the (license, text) pairs in ``templates``.

    A passage matches its most similar templates if they score at least ``threshold``. Adds ``matches``, which
    lists each license with its best Dice coefficient, sorted by descending score and then name, and the top
    match as ``license`` and ``dice``. If nothing matches, as with null or empty text, the list is empty and
    the other two columns are null. Each row is scanned independently and in full, so duplicate rows are
    preserved. Existing columns with the same names as the outputs are replaced.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    matcher = _compile_templates(docs.sparkSession, templates, threshold)

    def summarise_matches(matches: Column) -> Column:
        best = F.get(matches, 0)
        return F.struct(
            best["license"].alias("license"),
            best["dice"].alias("dice"),
            matches.alias("matches"),
        )

    all_matches = let(_normalised_lines(text_or_empty()), matcher.in_document)
    results = F.inline(
        F.transform(F.array(_best_per_license(all_matches)), summarise_matches)
    )
    return docs.drop("license", "dice", "matches").select("*", results)


@dataclass(frozen=True)
class _Matcher:
    """Builds expressions that return an array of (license, dice) structs for the matching templates."""

    templates: Column
    known_bigrams: list[int]
    openings: list[int]
    threshold: float

    def in_document(self, lines: Column) -> Column:
        line_matches = F.flatten(
            F.transform(
                lines, lambda words: self._in_passage(_bigrams(words), self.templates)
            )
        )
        return F.concat(
            line_matches, let(let(F.flatten(lines), _bigrams), self._across_lines)
        )

    def _across_lines(self, bigrams: Column) -> Column:
        known_positions = F.filter(
            sequence_from_one(F.size(bigrams)),
            lambda i: self._is_known(F.get(bigrams, i - 1)),
        )
        return let(
            known_positions,
            lambda pos: F.concat(
                self._in_stretches(bigrams, pos), self._in_spans(bigrams, pos)
            ),
        )

    def _is_known(self, bigram: Column) -> Column:
        return bigram.isin(self.known_bigrams)

    def _closest(self, candidates: Column) -> Column:
        cutoff = F.greatest(F.array_max(candidates["dice"]), F.lit(self.threshold))
        return let(
            cutoff,
            lambda min_dice: F.filter(
                candidates, lambda match: match["dice"] >= min_dice
            ),
        )

    def _in_stretches(self, bigrams: Column, positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                positions,
                lambda pos, i: F.coalesce(
                    F.abs(F.get(positions, i + step) - pos) > _MAX_GAP + 1, F.lit(True)
                ),
            )

        def match_region(first: Column, last: Column) -> Column:
            return self._in_passage(
                F.slice(bigrams, first, last - first + 1), self.templates
            )

        return F.flatten(
            F.zip_with(find_boundaries(-1), find_boundaries(1), match_region)
        )

    def _in_spans(self, bigrams: Column, positions: Column) -> Column:
        """Keep the best matches among spans with the same start position, so the cost is linear in text length."""

        def match_spans_at(start: Column) -> Column:
            def match_template(template: Column) -> Column:
                lengths = F.filter(
                    sequence_from_one(template["reach"]),
                    lambda n: F.get(bigrams, start + n - 2) == template["closing"],
                )
                spans = F.transform(lengths, lambda n: F.slice(bigrams, start, n))
                return F.flatten(
                    F.transform(
                        spans, lambda span: self._in_passage(span, F.array(template))
                    )
                )

            candidates = F.filter(
                self.templates,
                lambda template: template["opening"] == F.get(bigrams, start - 1),
            )
            return let(
                F.flatten(F.transform(candidates, match_template)), self._closest
            )

        starts = F.filter(
            positions, lambda pos: F.get(bigrams, pos - 1).isin(self.openings)
        )
        return F.flatten(F.transform(starts, match_spans_at))

    def _in_passage(self, passage: Column, templates: Column) -> Column:
        """Match a passage against the templates, pruning those that cannot reach the threshold.

        The overlap is bounded by both the template size and the number of known bigrams in the passage.
        """

        def match_templates(size: Column, known: Column) -> Column:
            def dice(overlap: Column, other_size: Column) -> Column:
                return F.try_divide(2 * overlap, size + other_size)

            def could_match(template: Column) -> Column:
                other_size = F.size(template["bigrams"])
                return (
                    dice(F.least(F.size(known), other_size), other_size)
                    >= self.threshold
                )

            def score_template(template: Column) -> Column:
                score = dice(
                    F.size(F.array_intersect(known, template["bigrams"])),
                    F.size(template["bigrams"]),
                )
                return F.struct(
                    template["license"].alias("license"), score.alias("dice")
                )

            matches = let(
                F.transform(F.filter(templates, could_match), score_template),
                self._closest,
            )
            return F.when(
                dice(F.size(known), F.size(known)) >= self.threshold, matches
            ).otherwise(F.array())

        return let(
            F.array_distinct(passage),
            lambda unique: let(
                F.filter(unique, self._is_known),
                lambda known: match_templates(F.size(unique), known),
            ),
        )


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> _Matcher:
    """Preprocess the templates once, using the same expressions as for documents, and embed them as literals."""

    def compile_template(template: Column) -> Column:
        bigrams = let(F.flatten(_normalised_lines(template[1])), _bigrams)
        return F.struct(
            template[0].alias("license"),
            F.array_distinct(bigrams).alias("bigrams"),
            F.get(bigrams, 0).alias("opening"),
            F.try_element_at(bigrams, F.lit(-1)).alias("closing"),
            (F.size(bigrams) * _MAX_SPAN_RATIO).alias("reach"),
        )

    texts = F.from_json(F.lit(json.dumps(list(templates))), "array<array<string>>")
    compiled_json = (
        spark.range(1)
        .select(F.to_json(F.transform(texts, compile_template)))
        .first()[0]
    )
    compiled = json.loads(compiled_json)
    known_bigrams = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    openings = sorted(
        {template["opening"] for template in compiled if template["bigrams"]}
    )
    return _Matcher(
        F.from_json(F.lit(compiled_json), f"array<{_TEMPLATE_TYPE}>"),
        known_bigrams,
        openings,
        threshold,
    )


def _normalised_lines(text: Column) -> Column:
    """Split each line into lowercase words, dropping punctuation and comment markers and normalising "licence"."""
    cleaned = F.replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        F.lit("https:"),
        F.lit("http:"),
    )
    return F.transform(
        F.split(cleaned, "\n"),
        lambda line: F.regexp_extract_all(line, F.lit(_TERM_PATTERN), 0),
    )


def _bigrams(words: Column) -> Column:
    return F.transform(
        sequence_from_one(F.size(words) - 1),
        lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i)),
    )


def _best_per_license(matches: Column) -> Column:
    def deduplicate_by_license(ranked: Column) -> Column:
        names = ranked["license"]
        return F.transform(
            F.array_distinct(names),
            lambda name: F.get(ranked, F.array_position(names, name) - 1),
        )

    keyed = F.transform(
        matches,
        lambda match: F.struct((-match["dice"]).alias("rank"), match.alias("match")),
    )
    return let(F.sort_array(keyed)["match"], deduplicate_by_license)
