"""Find and redact credentials, running each rule only on the documents that could match it.

Each rule's regex is converted to a Boolean trigram query, the inverted index returns candidate
documents, and the regex then verifies them. A rule without required trigrams runs on every
document. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.expressions import (
    let,
    null_to_empty,
    named_struct,
    scan,
    unique_column_name,
)
from stallwise.llm.lookups import lookup_join
from stallwise.llm.trigram_index import doc_bit, doc_block, build_index, search
from stallwise.llm.trigram_queries import MATCH_ALL, regex_to_query
from stallwise.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that detects one `kind` of secret. It must not match the empty string.

    The secret is the capture `group`, which must end where the match ends. Matches are leftmost
    and non-overlapping; those whose secret is shorter than `min_length` are then dropped. A span
    covers only the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization: bearer ([\w.~+/=-]+)", group=1, min_length=16
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", group=1, min_length=3
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    output_column: str = "spans",
) -> DataFrame:
    """Add an array column of secret spans, each with `start`, `rule`, `end` and `kind`.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start
    and then by rule index; spans from different rules may overlap. `index` is an optional
    materialized result of `build_index` for the same documents.

    Null and empty texts have no spans, and long texts are scanned in full. Rows with a null id are
    not indexed and are checked against every rule; rows with duplicate ids are each verified on
    their own text. An existing `output_column` is replaced, other columns are preserved, and empty
    input produces empty output.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := regex_to_query(rule.pattern)) != MATCH_ALL
    }
    doc_id = F.col(id_column)
    text = null_to_empty(text_column)
    block_column = unique_column_name(docs, f"{output_column}_block")
    may_match = dict.fromkeys(rules, F.lit(True))
    if queries:
        index = build_index(docs, id_column, text_column) if index is None else index
        blocks = search(index, list(queries.values())).withColumnRenamed("block", "key")
        docs = lookup_join(docs, doc_block(doc_id), materialize(blocks), block_column)
        for query_index, rule in enumerate(queries):
            is_candidate = (
                F.col(block_column)["candidates"][query_index].bitwiseAND(
                    doc_bit(doc_id)
                )
                != 0
            )
            may_match[rule] = doc_id.isNull() | is_candidate
    spans_per_rule = (
        F.when(may_match[rule], _match_spans(text, rule, rule_index)).otherwise(
            F.array()
        )
        for rule_index, rule in enumerate(rules)
    )
    return docs.withColumn(output_column, F.sort_array(F.concat(*spans_per_rule))).drop(
        block_column
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all rows with each secret replaced by `mask`. Overlapping secrets share one mask.

    Key names in assignments, texts without secrets (including nulls), and all other columns are
    unchanged.
    """
    rules = [replace(rule, whole_match=False) for rule in rules]
    spans_column = unique_column_name(docs, "spans")
    spans = F.col(spans_column)
    text = F.col(text_column)
    redacted = F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)
    return (
        find_secrets(docs, rules, None, id_column, text_column, spans_column)
        .withColumn(text_column, redacted)
        .drop(spans_column)
    )


def _match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's spans. End offsets are the cumulative sum of gap and match lengths."""

    def build_span(span_text: Column, end: Column) -> Column:
        start = end - F.length(span_text)
        return named_struct(
            start=start, rule=F.lit(rule_index), end=end, kind=F.lit(rule.kind)
        )

    def null_if_too_short(secret: Column, span: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = scan(lengths, F.lit(0), lambda acc, length: acc + length)
        secrets = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        spans = F.zip_with(matches if rule.whole_match else secrets, ends, build_span)
        valid_spans = F.array_compact(F.zip_with(secrets, spans, null_if_too_short))
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    pattern = F.lit(rule.pattern)
    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Redact the spans by joining the text between them with `mask`.

    The text is sliced as UTF-32, whose fixed width gives constant-time access to any code point.
    """

    def find_gaps(running_max_ends: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), running_max_ends)
        ends = F.concat(spans["start"], F.array(F.length(text)))
        gaps = F.arrays_zip(starts.alias("start"), ends.alias("end"))
        return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def join_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            start, end = 4 * gap["start"], 4 * gap["end"]
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            with_bom = F.concat(
                F.unhex(F.lit("0000FEFF")),
                F.substring(utf32_bytes, start + 1, end - start),
            )
            return F.decode(with_bom, "UTF-32")

        gaps = find_gaps(
            scan(spans["end"], F.lit(0), lambda acc, end: F.greatest(acc, end))
        )
        return F.array_join(F.transform(gaps, extract_gap), mask)

    return let(F.encode(text, "UTF-32"), join_gaps)
