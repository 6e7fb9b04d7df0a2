"""Document quality filtering against per-language reference distributions, in pure Spark SQL.

Each document is summarized by two histograms: character counts by class, and counts of the
language's common words with a bin for all other words. Keyword lists, all-caps text and symbol spam
have a high Jensen-Shannon distance (base 2, so from 0 to 1) from the reference in one or both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearline.frames import aggregate, extend, extend_without_inlining, project
from wearline.llm.columns import TEXT, stash_columns, restore_columns
from wearline.llm.joins import attach
from wearline.session import checkpointed

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The histogram also has a whitespace bin and a catch-all bin for lowercase and caseless letters.
CHARACTER_CLASSES = {
    "capitals": r"[\p{Lu}\p{Lt}]",
    "digits": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#*%&@/\\_]]",
    "symbols": r"[\p{S}\p{C}\p{Z}#*%&@/\\_]",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the character and word distances."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.28
    max_word_distance: float = 0.26
    min_judged_characters: int = 200
    """The character distance is null for shorter texts."""
    min_judged_words: int = 50
    """The word distance is null for texts with fewer words."""
    common_words: int = 12
    common_word_letters: int = 5
    """Maximum length of a common word. The aim is to select function words, which are short."""
    min_reference_documents: int = 10
    """Minimum number of documents passing the base rules needed to fit a language's reference."""


def score_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Score documents, adding counts, `base_failed`, `kept` and both distances and dropping `text`.

    Words are delimited by ASCII whitespace. The counts are `n_words`, `word_chars`, `n_symbols`
    (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words covered by a repeated trigram). A text fails the base rules if it has
    too few words or too many repeated words. It is kept if it passes them and does not diverge
    from `references`, which default to the result of `fit_references` on `docs`.

    A text diverges if one distance exceeds its threshold or both are close to theirs. Precisely,
    each squared distance is corrected for the sampling noise expected at that text length and
    divided by its squared threshold, and the text diverges if the two sum to more than 1.

    A distance is null, and is ignored, if the text is too short or `lang` is null or has no
    reference. A null text is treated as empty and fails. Each row is scored individually on its
    full text, so ids may be null or duplicated.
    """
    if references is None:
        doc_stats = checkpointed(
            _compute_document_stats(docs, _find_common_words(docs, rules), rules)
        )
        references = _compute_median_frequencies(doc_stats, rules)
    else:
        doc_stats = _compute_document_stats(docs, references, rules)

    def build_distance_expr(kind: str, total: str, min_count: int) -> str:
        distance = jensen_shannon_distance(f"{kind}_counts", total, f"{kind}_shares")
        return f"IF({total} >= {max(min_count, 1)}, {distance}, NULL)"

    def build_divergence_score_expr(kind: str, total: str, threshold: float) -> str:
        sampling_bias = f"try_divide(size({kind}_counts) - 1, 8 * ln(2) * {total})"
        return (
            f"greatest(pow({kind}_distance, 2) - {sampling_bias}, 0) / {threshold**2}"
        )

    scored = extend(
        attach(
            doc_stats.drop("group_size", "common_words"),
            references,
            "lang",
            spread_by="part",
        ),
        character_distance=build_distance_expr(
            "character", "n_chars", rules.min_judged_characters
        ),
        word_distance=build_distance_expr("word", "n_words", rules.min_judged_words),
    )
    character_score = build_divergence_score_expr(
        "character", "n_chars", rules.max_character_distance
    )
    word_score = build_divergence_score_expr("word", "n_words", rules.max_word_distance)
    scored = extend(
        scored, kept=f"NOT base_failed AND {character_score} + {word_score} <= 1"
    )
    return restore_columns(
        scored,
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `score_quality`, unchanged. No text is shuffled."""
    df = stash_columns(docs, lang="lang", text="text")
    return restore_columns(score_quality(df, rules).filter("kept"))


def fit_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Fit the reference `common_words`, `word_shares` and `character_shares` for each `lang`.

    Common words are the short words with the highest document frequency. Shares are medians over
    the documents that pass the base rules, normalized to sum to one. This makes a reference robust
    to spam and duplicates unless they are the majority.
    """
    return _compute_median_frequencies(
        _compute_document_stats(docs, _find_common_words(docs, rules), rules), rules
    )


def jensen_shannon_distance(counts: str, total: str, reference: str) -> str:
    """Build SQL for the distance between the array `counts / total` and the `reference` shares."""
    terms = f"""zip_with(transform({counts}, count -> count / {total}), {reference},
                         (p, q) -> IF(p > 0, p * log2(2 * p / (p + q)), 0)
                                 + IF(q > 0, q * log2(2 * q / (p + q)), 0))"""
    return f"sqrt(abs({_sum(terms, '0D')}) / 2)"


def _sum(array: str, zero: str = "0L") -> str:
    return f"aggregate({array}, {zero}, (so_far, term) -> so_far + term)"


def _let(body: str, **bindings: str) -> str:
    """Wrap `body` in sequential let bindings, since Catalyst would inline a column into a lambda."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _find_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    short_word_pattern = (
        rf"r'\s([\p{{L}}\p{{M}}]{{1,{rules.common_word_letters}}})(?=\s)'"
    )
    short_words_expr = f"array_distinct(regexp_extract_all(concat(' ', {TEXT}, ' '), {short_word_pattern}, 1))"
    # Add an empty-string sentinel to every document. It ranks first and gives the document count.
    doc_words = project(
        docs, "lang", word=f"explode(array_append({short_words_expr}, ''))"
    )
    doc_frequencies = aggregate(doc_words, ["lang", "word"], documents="count(*)")
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY documents DESC, word)"
    top_words = extend(doc_frequencies, place=rank_expr).filter(
        f"place <= {rules.common_words + 1}"
    )
    word_list_expr = "sort_array(collect_list(nullif(word, '')))"
    common_words = aggregate(
        top_words, ["lang"], group_size="max(documents)", common_words=word_list_expr
    )
    return checkpointed(common_words)


def _compute_document_stats(
    docs: DataFrame, languages: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each document's base counts and both histograms, whose last bin is a catch-all."""
    df = stash_columns(
        docs, "text", lang="lang", text=TEXT, part="spark_partition_id()"
    )
    df = attach(
        df, languages.select("lang", "group_size", "common_words"), "lang", "part"
    )
    normalized_text = "text"
    for code_point in range(0x09, 0x0E):
        normalized_text = f"replace({normalized_text}, chr({code_point}), ' ')"
    df = extend_without_inlining(
        extend(extend(df, blanked=normalized_text), parts="split(blanked, ' ')"),
        words="array_remove(parts, '')",
        n_blanks="size(parts) - 1L",
        n_chars="bigint(length(blanked))",
        unusual="regexp_replace(blanked, '[a-z ]+', '')",
    )

    class_counts = ", ".join(
        f"regexp_count(unusual, r'{p}')" for p in CHARACTER_CLASSES.values()
    )
    is_short = f"length(word) <= {rules.common_word_letters}"
    occurrence_count = "bigint(size(found) - size(array_remove(found, word)))"
    df = extend_without_inlining(
        df,
        n_words="bigint(size(words))",
        word_chars="n_chars - n_blanks",
        n_symbols="bigint(regexp_count(unusual, '[#*$%&|<>]'))",
        n_dup_lines=_let(
            "bigint(size(lines) - size(array_distinct(lines)))",
            lines=r"filter(split(text, chr(10)), line -> line RLIKE r'\S')",
        ),
        n_repeat_words=_count_repeated_words(),
        character_counts=_let(
            f"array_append(counts, n_chars - {_sum('counts')})",
            counts=f"array(n_blanks, {class_counts})",
        ),
        word_counts=_let(
            f"array_append(counts, size(words) - {_sum('counts')})",
            found=f"filter(words, word -> {is_short} AND array_contains(common_words, word))",
            counts=f"transform(common_words, word -> {occurrence_count})",
        ),
    ).drop("text", "blanked", "parts", "words", "unusual")
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return extend(df, base_failed=f"n_words < {rules.min_words} OR {is_repetitive}")


def _count_repeated_words() -> str:
    """Build SQL that counts the `words` covered by a repeated trigram, in O(n log n).

    Sorting makes equal trigrams adjacent. Most texts have few repeats, so trigrams are prefiltered
    by hash before sorting, unless the hash lookups would cost more than they save.
    """
    return _let(
        _sum("transform(starts, (start, at) -> least(3, start - get(starts, at - 1)))"),
        hashes="""transform(slice(words, 3, size(words)),
                            (word, at) -> hash(words[at], words[at + 1], word))""",
        rising="sort_array(hashes)",
        twice="array_distinct(filter(rising, (one, at) -> one = get(rising, at + 1)))",
        suspects="""CASE
            WHEN size(twice) = 0 THEN array()
            WHEN size(twice) > 400 THEN sequence(1, size(hashes))
            ELSE filter(sequence(1, size(hashes)), at -> array_contains(twice, hashes[at - 1]))
        END""",
        ordered="""sort_array(transform(suspects, at ->
                       named_struct('gram', concat_ws(' ', slice(words, at, 3)), 'start', at)))""",
        starts="""sort_array(filter(ordered, (one, at) ->
                      one.gram IN (get(ordered, at - 1).gram, get(ordered, at + 1).gram)).start)""",
    )


def _compute_median_frequencies(doc_stats: DataFrame, rules: QualityRules) -> DataFrame:
    def build_medians_expr(counts: str, total: str, n_bins: int) -> str:
        # Rounding limits the number of distinct shares, which bounds the state of an exact median.
        bin_medians = (
            f"median(round(get({counts}, {i}) / {total}, 4))" for i in range(n_bins)
        )
        return f"array_compact(array({', '.join(bin_medians)}))"

    def normalize(shares: str) -> str:
        return f"transform({shares}, share -> try_divide(share, {_sum(shares, '0D')}))"

    group_keys = ["lang", "group_size", "common_words"]
    medians = aggregate(
        doc_stats.filter("lang IS NOT NULL AND NOT base_failed AND n_words > 0"),
        group_keys,
        documents="count(*)",
        by_class=build_medians_expr(
            "character_counts", "n_chars", len(CHARACTER_CLASSES) + 2
        ),
        by_word=build_medians_expr("word_counts", "n_words", rules.common_words + 1),
    ).filter(f"documents >= {rules.min_reference_documents}")
    share_exprs = {
        "word_shares": normalize("by_word"),
        "character_shares": normalize("by_class"),
    }
    return checkpointed(project(medians, *group_keys, **share_exprs))
