"""Quality filters: remove per-host boilerplate lines and reject documents with too little content.

Each text is read once and reduced to a profile of a few metrics and one hash per line. All
aggregation runs on these profiles, so assessing quality never shuffles the text. Only built-in
Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.expressions import (
    has_word,
    indices,
    let,
    null_to_empty,
    named_struct,
    unique_column_name,
    split_on_whitespace,
)
from stallwise.llm.lookups import lookup_join
from stallwise.sources.scratch import materialize_with_cleanup, materialize

_WINDOW_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate detection.

    A document fails the base checks if it has fewer than `min_words` words, or more than
    `max_repeat_percent` of its words are in repeated n-grams. A line is shared if it appears in
    more than `max_line_documents` documents of a host. One or more consecutive shared lines with at
    least `min_passage_words` words in total are boilerplate regardless of host size. Shorter lines
    recur by chance in a large host, so they must also appear in more than `max_line_share` of its
    documents. A document is also rejected if removing its boilerplate leaves fewer than `min_words`
    words, or less than `min_share_left` of its original word count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_share_left: float = 0.2
    min_passage_words: int = 5


def assess_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Compute a quality verdict for each row of `docs`.

    Returns `doc_id`, `content` (a hash of host and text), the fields of `text_metrics`,
    `base_failed`, `removed_lines` (zero-based line numbers), `n_removed_words` and `kept`.

    Documents with the same host and text are counted once, so duplicate rows and exact copies get
    the same verdict and do not mark each other as boilerplate; deduplication is a separate step.
    A null text is treated as empty and fails. Null hosts are grouped together, and a null id is
    treated like any other. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    profiles = materialize(
        docs.select(
            _document_key(id_column, text_column, host_column),
            F.xxhash64(host_column),
            text_metrics(text_column),
            _line_profiles(text_column),
        ).toDF("doc", "host", "measures", "lines")
    )
    lines = profiles.select(
        "doc", "host", F.posexplode("lines").alias("place", "one")
    ).select("doc", "host", "place", "one.*")
    shared_lines = _find_shared_lines(profiles, lines, thresholds)
    occurrence = F.struct("place", "line_no", "n_words", "shared.common")
    removals = (
        lookup_join(lines, F.struct("host", "line"), shared_lines, "shared", "inner")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(occurrence)).alias("shared"))
        .select("doc", _boilerplate_lines(F.col("shared"), thresholds).alias("removed"))
    )

    removed = F.coalesce("removed", F.array())
    n_words = F.col("n_words")
    n_removed_words = F.col("n_removed_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    min_words_left = F.greatest(
        F.lit(thresholds.min_words), thresholds.min_share_left * n_words
    )
    too_few_words_left = (n_removed_words > 0) & (
        n_words - n_removed_words < min_words_left
    )
    return (
        profiles.join(removals, "doc", "left")
        .select(
            "doc.*",
            "measures.*",
            removed["line_no"].alias("removed_lines"),
            F.aggregate(
                removed,
                F.lit(0).cast("long"),
                lambda total, line: total + line["n_words"],
            ).alias("n_removed_words"),
        )
        .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & ~too_few_words_left)
    )


def clean_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Keep rows that pass `assess_quality` and strip boilerplate. Other columns are unchanged."""
    verdict_column = unique_column_name(docs, "verdict")
    verdict = F.col(verdict_column)
    text = F.col(text_column)

    def find_affected_docs() -> DataFrame:
        return (
            assess_quality(docs, thresholds, id_column, text_column, host_column)
            .filter(~F.col("kept") | (F.size("removed_lines") > 0))
            .select(F.struct("doc_id", "content").alias("key"), "kept", "removed_lines")
            .distinct()
        )

    def strip_boilerplate(lines: Column) -> Column:
        line_numbers = F.array_except(indices(F.size(lines)), verdict["removed_lines"])
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    cleaned = F.when(verdict.isNull(), text).otherwise(
        let(F.split(text, "\n"), strip_boilerplate)
    )
    join_key = _document_key(id_column, text_column, host_column)
    return (
        lookup_join(
            docs,
            join_key,
            materialize_with_cleanup(find_affected_docs),
            verdict_column,
            extra_bytes=4 * F.size("removed_lines"),
        )
        .filter(verdict.isNull() | verdict["kept"])
        .withColumn(text_column, cleaned)
        .drop(verdict_column)
    )


def text_metrics(text: Column | str) -> Column:
    """Return a struct of metrics computed independently for each document.

    The fields are `n_words`; `word_chars`, the code points in those words; `n_symbols`, characters
    typical of markup and spam; `n_dup_lines`, non-blank lines that duplicate an earlier line; and
    `n_repeat_words`, words covered by any word trigram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), has_word)

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return named_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    return let(split_on_whitespace(text), compute_metrics)


def normalise_line(line: Column) -> Column:
    """Lowercase, replace numbers with 0, and collapse punctuation and whitespace to one space."""
    digits_masked = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    return F.trim(F.regexp_replace(digits_masked, r"[\x09-\x0D\p{Z}\p{P}]+", " "))


def _document_key(id_column: str, text_column: str, host_column: str) -> Column:
    """Build a join key for rows that share a verdict. Using a struct makes the join null-safe."""
    return named_struct(
        doc_id=F.col(id_column),
        content=F.xxhash64(host_column, null_to_empty(text_column)),
    )


def _line_profiles(text_column: str) -> Column:
    """Return the line number, normalised hash and word count of each non-blank line."""

    def profile_line(line: Column, line_no: Column) -> Column:
        line_hash = F.xxhash64(normalise_line(line))
        return named_struct(
            line_no=line_no, line=line_hash, n_words=F.size(split_on_whitespace(line))
        )

    profiles = F.transform(F.split(null_to_empty(text_column), "\n"), profile_line)
    return F.filter(profiles, lambda line: line["n_words"] > 0)


def _find_shared_lines(
    profiles: DataFrame, lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return shared lines for `lookup_join`, flagging those above `max_line_share` as `common`.

    The distinct count first distributes a key's rows by document, so hot hosts and lines do not
    cause skew.
    """
    counts = F.count_distinct("doc.content").alias("documents"), F.count("*").alias(
        "uses"
    )
    is_frequent = F.col("documents") > thresholds.max_line_documents
    hosts = materialize(
        profiles.groupBy(F.col("host").alias("key")).agg(*counts).filter(is_frequent)
    )
    candidates = lines.groupBy("host", "line").agg(*counts).filter(is_frequent)
    is_common = F.col("documents") > thresholds.max_line_share * F.col(
        "whole_host.documents"
    )
    return materialize(
        lookup_join(candidates, F.col("host"), hosts, "whole_host", "inner").select(
            F.struct("host", "line").alias("key"), "uses", is_common.alias("common")
        )
    )


def _boilerplate_lines(shared_lines: Column, thresholds: QualityThresholds) -> Column:
    """Filter a document's shared lines, sorted by `place`, to those common or part of a passage.

    `place` counts only non-blank lines, so a blank line does not end a passage, and a window of
    `min_passage_words` lines on either side is enough to tell whether it has that many words.
    """
    min_words = thresholds.min_passage_words

    def is_boilerplate(line: Column, index: Column) -> Column:
        def add_neighbour(total: Column, offset: Column) -> Column:
            neighbour = F.get(shared_lines, index + offset)
            is_contiguous = neighbour["place"] == line["place"] + offset
            return total + F.when(is_contiguous, neighbour["n_words"]).otherwise(0)

        passage_words = F.aggregate(
            F.sequence(F.lit(-min_words), F.lit(min_words)), F.lit(0), add_neighbour
        )
        return line["common"] | (passage_words >= min_words)

    return F.filter(shared_lines, is_boilerplate)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by hash and comparing text only on hash matches."""

    def pack_hash_and_start(start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + offset] for offset in range(_WINDOW_SIZE)))
        return F.shiftleft(ngram_hash.cast("long"), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return named_struct(
            phrase=F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_SIZE)),
            start=start,
        )

    hashes = F.transform(indices(F.size(words) - _WINDOW_SIZE + 1), pack_hash_and_start)
    candidates = _items_with_duplicate_keys(
        hashes, lambda packed: F.shiftright(packed, 32)
    )
    repeats = _items_with_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["phrase"]
    )
    covered_positions = F.transform(
        repeats["start"], lambda start: F.sequence(start, start + _WINDOW_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return items whose key occurs more than once. The key must be their primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(F.get(sorted_items, index - 1)))
            | (key(item) == key(F.get(sorted_items, index + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
