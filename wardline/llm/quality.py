"""Quality rules built from native Spark expressions: repetition within a document and per-host boilerplate lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from wardline.llm.staging import bind, deduplicate_by_id, store, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents."""

    # A line is removed if it appears in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 5
    # If set, lines in at most this fraction of a host's documents are kept, so results depend on host size.
    max_line_share: float = 0.0
    # A document is rejected if less than this fraction of its letters and digits remains.
    min_kept_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50
    # Lines with a shorter normalized length are kept. Raising it keeps coincidental repeats, but also short boilerplate.
    min_line_size: int = 1


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines and evaluate every document against the quality thresholds.

    Returns ``doc_id``, the fields of ``text_statistics``, ``base_failed`` (too short or too
    repetitive), ``kept`` (not ``base_failed`` and meets ``min_kept_share``), ``removed_lines``
    (zero-based), ``kept_share`` and ``clean_text``. Texts are read a second time, and shuffled,
    only if ``clean_text`` is used.

    Lines are compared by a hash of their lower-cased letters and digits, with all numbers normalized
    to 0. A line with no letters or digits is always kept. Null text is treated as empty, and so is
    too short. Null hosts form their own group. Null and duplicate ids are handled as in
    ``deduplicate_by_id``; identical texts with different ids are counted separately. Long texts are
    not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    docs = deduplicate_by_id(
        docs.select("doc_id", text_or_empty().alias("text"), col(host).alias("host"))
    )
    host_key = xxhash64("host", isnull("host")).alias("host")
    text = col("text")
    profiles = store(
        docs.select(
            "doc_id",
            host_key,
            text_statistics(text).alias("base"),
            _fingerprint_lines(text).alias("lines"),
        )
    )

    lines = profiles.select(
        "doc_id", "host", posexplode("lines").alias("number", "line")
    )
    lines = lines.select("doc_id", "host", "number", "line.*").where(
        col("size") >= max(limits.min_line_size, 1)
    )
    # Both sides are materialized, so adaptive execution can split a join skewed by a very common line.
    removals = (
        lines.join(store(_find_boilerplate_lines(profiles, limits)), ["host", "key"])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("number")).alias("removed"),
            F.sum("size").alias("removed_size"),
        )
    )

    total_size = aggregate("lines.size", lit(0).cast("long"), lambda acc, x: acc + x)
    doc_stats = profiles.select("doc_id", "base", total_size.alias("size")).join(
        removals, "doc_id", "left"
    )
    base_failed = (col("base.n_words") < limits.min_words) | (
        100 * col("base.n_repeat_words")
        > limits.max_repeat_percent * col("base.n_words")
    )
    kept_share = 1 - coalesce(try_divide("removed_size", "size"), lit(0.0))
    removed_lines = coalesce("removed", array().cast("array<int>"))
    return doc_stats.join(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id",
        "base.*",
        base_failed.alias("base_failed"),
        (~base_failed & (kept_share >= limits.min_kept_share)).alias("kept"),
        removed_lines.alias("removed_lines"),
        kept_share.alias("kept_share"),
        _remove_lines(text, removed_lines).alias("clean_text"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    ``n_words`` and ``word_chars`` count the words delimited by ASCII whitespace and their code points.
    ``n_symbols`` counts markup characters. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words in trigrams that occur more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                lines, lambda values: size(values) - size(array_distinct(values))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return bind(array_remove(split(text, _WHITESPACE_PATTERN), ""), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting hashes packed with their positions finds the few candidates that need a full text comparison.
    """
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    packed = transform(
        first_words,
        lambda word, pos: shiftleft(xxhash64(word, words[pos + 1], words[pos + 2]), 32)
        + pos,
    )
    candidates = _find_duplicate_entries(packed, lambda entry: shiftright(entry, 32))
    starts = transform(
        candidates, lambda entry: entry.bitwiseAND(0x7FFFFFFF).cast("int") + 1
    )
    trigrams = transform(
        starts,
        lambda pos: struct(
            array_join(F.slice(words, pos, 3), " ").alias("text"), pos.alias("at")
        ),
    )
    duplicates = _find_duplicate_entries(trigrams, lambda trigram: trigram["text"])
    return size(
        array_distinct(
            flatten(
                transform(duplicates["at"], lambda pos: array(pos, pos + 1, pos + 2))
            )
        )
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. The key must be their primary sort key."""

    def filter_adjacent_matches(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, pos: key(entry).isin(
                key(get(sorted_entries, pos - 1)), key(get(sorted_entries, pos + 1))
            ),
        )

    return bind(sort_array(entries), filter_adjacent_matches)


def _fingerprint_lines(text: Column) -> Column:
    """Return the hash and length of each normalized line."""
    alphanumeric_text = regexp_replace(lower(text), r"[^\p{L}\p{N}\n]+", "")
    lines = split(regexp_replace(alphanumeric_text, r"\p{N}+", "0"), "\n")
    return transform(
        lines,
        lambda line: struct(xxhash64(line).alias("key"), length(line).alias("size")),
    )


def _find_boilerplate_lines(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    doc_line_keys = profiles.select(
        "host", explode(array_distinct("lines.key")).alias("key")
    )
    frequent_lines = (
        doc_line_keys.groupBy("host", "key")
        .count()
        .where(col("count") > limits.max_line_documents)
    )
    if limits.max_line_share:
        host_thresholds = store(
            profiles.groupBy("host").agg(
                (limits.max_line_share * count("*")).alias("spared")
            )
        )
        frequent_lines = (
            store(frequent_lines).join(host_thresholds, "host").where("count > spared")
        )
    return frequent_lines.select("host", "key")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based ``line_numbers``, which must be in ascending order."""

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(line_numbers, -1)
        upper_bounds = array_append(line_numbers, size(lines))
        segments = zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(lines, low + 2, high - low - 1),
        )
        return array_join(flatten(segments), "\n")

    return bind(split(text, "\n"), join_remaining_lines)
