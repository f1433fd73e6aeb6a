"""Encode and decode columns with byte-level BPE, exactly matching the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.bpe.lexicon import Lexicon, compile_lexicon
from stallwise.llm.bpe.splitting import split_words
from stallwise.llm.bpe.vocabulary import SHORT_WORD_LIMIT, Vocabulary
from stallwise.llm.expressions import sanitize_utf8
from stallwise.llm.ragged import (
    unflatten_bytes,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
    iter_chunks,
)
from stallwise.llm.workers import ship_file, ship_library
from stallwise.sources.scratch import staged

# Text bytes or token ids that a worker processes per chunk. A larger row gets its own chunk.
_CHUNK_SIZE = 2**21

# Number of word counts a task buffers before flushing a partial aggregate.
_MAX_COUNTED_WORDS = 500_000

# Maximum candidates per lexicon entry. Ranking runs in one task, so a minimum frequency derived
# from this value bounds its input.
_MAX_CANDIDATES = 32


@dataclass(frozen=True)
class Tokenizer:
    """Row-wise tokenization expressions for one vocabulary. None of them requires a shuffle.

    Null texts and id arrays are treated as empty, and invalid UTF-8 is replaced with U+FFFD. Texts
    are never truncated or padded and no tokens are added, but a special token that appears in the
    text is encoded as its id. Duplicate rows are preserved, and other columns are unchanged.
    """

    vocabulary: Vocabulary
    lexicon_file: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Read a tokenizer file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`."""
        ship_library(spark)
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        return cls(Vocabulary(path))

    def with_lexicon(
        self, docs: DataFrame, text_column: str = "text", size: int = 100_000
    ) -> Tokenizer:
        """Return a tokenizer with precomputed ids for up to `size` most frequent words in `docs`.

        Other words fall back to BPE merging, so any lexicon, even an empty one, gives the same ids.
        """
        partial_counts = docs.select(sanitize_utf8(text_column)).mapInArrow(
            self._count_words, "word binary, uses long"
        )
        counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        with staged(counts.filter(F.col("uses") > 1)) as counts:
            total_count = counts.agg(F.sum("uses")).first()[0] or 0
            candidates = counts.filter(
                F.col("uses") > total_count // (_MAX_CANDIDATES * size + 1)
            )
            top_words = candidates.orderBy(F.desc("uses"), "word").limit(size)
            words = top_words.toArrow()["word"].combine_chunks()
        entries = dict(
            zip(words.to_pylist(), self._encode_words(words, None).to_pylist())
        )
        lexicon_file = ship_file(docs.sparkSession, compile_lexicon(entries), "lexicon")
        return replace(self, lexicon_file=lexicon_file)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""
        return _apply_in_chunks(self.encode_portions, "array<int>", sanitize_utf8(text))

    def count(self, text: Column | str) -> Column:
        """Count the tokens in a text without transferring the ids out of the Python worker."""

        def count_tokens(texts: pa.Array) -> Iterator[pa.Array]:
            return (
                ids.value_lengths().cast(pa.int64())
                for ids in self.encode_portions(texts)
            )

        return _apply_in_chunks(count_tokens, "long", sanitize_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids but keeping special tokens."""

        def decode_batch(id_lists: pa.Array) -> Iterator[pa.Array]:
            offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
            return (
                self._decode(id_lists[chunk])
                for chunk in iter_chunks(offsets, _CHUNK_SIZE)
            )

        return _apply_in_chunks(decode_batch, "string", F.coalesce(ids, F.array()))

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in one pass, returning a struct of `ids` and the `decoded` text.

        If `packed` is true, `ids` is a binary value of little-endian unsigned 32-bit integers.
        """

        def round_trip_batch(texts: pa.Array) -> Iterator[pa.Array]:
            for ids in self.encode_portions(texts):
                fields = [_pack_token_ids(ids) if packed else ids, self._decode(ids)]
                yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        result_type = f"ids {'binary' if packed else 'array<int>'}, decoded string"
        return _apply_in_chunks(round_trip_batch, result_type, sanitize_utf8(text))

    def encode_portions(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of valid, non-null texts in bounded chunks. Runs on executors."""
        lexicon = (
            Lexicon(SparkFiles.get(self.lexicon_file)) if self.lexicon_file else None
        )
        for words, text_starts in self._split(texts):
            distinct = words.dictionary_encode()
            ids = self._encode_words(distinct.dictionary, lexicon).take(
                distinct.indices
            )
            yield pa.ListArray.from_arrays(ids.offsets.take(text_starts), ids.values)

    def _split(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for chunk in iter_chunks(flatten_bytes(texts)[1], _CHUNK_SIZE):
            yield split_words(texts[chunk], self.vocabulary.specials)

    def _encode_words(self, words: pa.Array, lexicon: Lexicon | None) -> pa.ListArray:
        """Encode each distinct word by lexicon lookup, special token lookup or BPE merging."""
        in_lexicon, parts = np.zeros(len(words), bool), []
        if lexicon:
            in_lexicon, lexicon_tokens = lexicon.transduce(words)
            parts.append(lexicon_tokens)
        specials = self.vocabulary.specials
        special_idx = (
            pc.index_in(words, pa.array(list(specials), words.type))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(~in_lexicon & (special_idx >= 0))
        parts.append(
            (matches, np.array(list(specials.values()), np.int32)[special_idx[matches]])
        )
        parts += self.vocabulary.merge(
            words, np.flatnonzero(~in_lexicon & (special_idx < 0))
        )

        word_idx, ids = map(np.concatenate, zip(*parts))
        offsets = lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
        return pa.ListArray.from_arrays(
            offsets, ids[np.argsort(word_idx, kind="stable")]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        tokens = pa.concat_arrays(
            [self.vocabulary.tokens, pa.array([b""], pa.large_binary())]
        )
        empty_id = len(tokens) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = flatten_bytes(
            tokens.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        )
        texts = unflatten_bytes(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def sum_counts(tables: list[pa.Table]) -> pa.Table:
            groups = pa.concat_tables(tables).group_by("word", use_threads=False)
            return groups.aggregate([("uses", "sum")]).rename_columns(
                {"uses_sum": "uses"}
            )

        pending: list[pa.Table] = []
        for batch in batches:
            for words, _ in self._split(batch.column(0)):
                word, frequency = words.value_counts().flatten()
                counts = pa.table({"word": word.cast(pa.binary()), "uses": frequency})
                pending.append(
                    counts.filter(
                        pc.less_equal(pc.binary_length(word), SHORT_WORD_LIMIT)
                    )
                )
                if sum(map(len, pending)) > _MAX_COUNTED_WORDS:
                    yield from sum_counts(pending).to_batches()
                    pending = []
        if pending:
            yield from sum_counts(pending).to_batches()


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    values, offsets = flatten_values(ids)
    return unflatten_bytes(values.astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def _apply_in_chunks(
    transform: Callable[[pa.Array], Iterator[pa.Array]],
    result_type: str,
    column: Column,
) -> Column:
    """Apply `transform` as an Arrow UDF that yields each batch in chunks to bound output size."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from transform(batch)

    return F.arrow_udf(transform_batches, result_type)(column)
