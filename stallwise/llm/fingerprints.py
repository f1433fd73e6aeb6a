"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is treated as a bag of terms weighted by term frequency. Each sample in a fingerprint
identifies one term and one quantization step of its weight. Two texts produce the same sample with
probability equal to their generalised Jaccard similarity: the sum of the per-term minimum weights
divided by the sum of the maximums. Only built-in Spark functions are used, and only the samples
are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.expressions import indices, let, split_on_whitespace

# Size of each sample's hash in bytes. Different samples collide with probability 1 in 65,536.
SAMPLE_BYTES = 2

# The minimum score times the text's total weight is exponentially distributed and exceeds this
# cutoff in two per billion samples, so scores guaranteed to exceed it are pruned early.
# An affected sample defaults to 0, which is far rarer than a hash collision.
_SCORE_CUTOFF = 20.0

# Slots aggregated per row. Larger bands cost more per draw; smaller bands increase shuffle size.
_BAND_SIZE = 8


def compute_fingerprints(
    docs: DataFrame,
    samples: int = 64,
    shingle_words: int = 1,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each document's `keys` and a binary `fingerprint` containing `samples` samples.

    Terms are shingles of `shingle_words` lowercased words over the whole text; a shorter text is a
    single term. Null and empty texts produce all-zero samples. Null is a valid key. Rows with the
    same key are merged into one fingerprint using each term's maximum weight, so exact duplicates
    have no effect. Other columns are ignored, and empty input produces empty output.
    """
    if samples < 1 or shingle_words < 1:
        raise ValueError("samples and shingle_words have to be at least 1.")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = F.col("terms")
    run_ends = F.col("ends")
    run_end = F.col("end")

    def is_run_end(index: Column) -> Column:
        return ~terms[index].eqNullSafe(F.get(terms, index + 1))

    # Compute term frequencies from run lengths in each row's sorted terms to avoid a shuffle.
    term_weights = (
        docs.select(
            *keys, F.sort_array(_shingle_hashes(text_column, shingle_words, seed))
        )
        .toDF(*key_aliases, "terms")
        .withColumn("ends", F.filter(indices(F.size(terms)), is_run_end))
        .select("*", F.posexplode_outer(run_ends).alias("run", "end"))
        .select(
            *key_aliases,
            F.coalesce(F.get(terms, run_end), F.lit(0)).alias("term"),
            F.coalesce(
                run_end - F.get(run_ends, F.col("run") - 1), run_end + 1, F.lit(1.0)
            ).alias("weight"),
            (F.size(terms) / _SCORE_CUTOFF).alias("scale"),
        )
    )
    slot = F.col("slot")
    entry_columns = [f"place_{offset}" for offset in range(_BAND_SIZE)]
    # Use FILTER rather than a conditional value so each row updates only its own slot's minimum.
    min_entries = [
        F.expr(f"min(entry) FILTER (WHERE place = {offset})")
        for offset in range(_BAND_SIZE)
    ]

    def sample_to_hex(entry_column: str) -> Column:
        sample = F.coalesce(entry_column, F.lit(0)) % 256**SAMPLE_BYTES
        return F.lpad(F.hex(sample), 2 * SAMPLE_BYTES, "0")

    def concat_bands(bands: Column) -> Column:
        zero_band = F.lit(bytes(_BAND_SIZE * SAMPLE_BYTES))
        parts = (
            F.coalesce(bands[band], zero_band) for band in range(0, samples, _BAND_SIZE)
        )
        return F.substring(F.concat(*parts), 1, samples * SAMPLE_BYTES)

    return (
        _draw_weighted_samples(term_weights, samples)
        .withColumns({"band": slot - slot % _BAND_SIZE, "place": slot % _BAND_SIZE})
        .groupBy(*key_aliases, "band")
        .agg(*map(Column.alias, min_entries, entry_columns))
        .select(
            *key_aliases,
            F.struct(
                "band", F.unhex(F.concat(*map(sample_to_hex, entry_columns)))
            ).alias("part"),
        )
        .groupBy(*key_aliases)
        .agg(let(F.map_from_entries(F.collect_list("part")), concat_bands))
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two fingerprints as the fraction of matching samples."""

    def samples_match(slot: Column) -> Column:
        start = slot * SAMPLE_BYTES + 1
        return F.substring(left, start, SAMPLE_BYTES) == F.substring(
            right, start, SAMPLE_BYTES
        )

    num_samples = (F.length(left) / SAMPLE_BYTES).cast("int")
    return F.try_divide(
        F.size(F.filter(indices(num_samples), samples_match)), num_samples
    )


def _shingle_hashes(text_column: str, shingle_words: int, seed: int) -> Column:
    """Return an array with the hash of each shingle in the text."""

    def hash_shingles(words: Column) -> Column:
        if shingle_words == 1:
            return F.transform(words, lambda word: F.xxhash64(F.lit(seed), word))
        num_shingles = F.greatest(
            F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            indices(num_shingles),
            lambda i: F.xxhash64(F.lit(seed), F.slice(words, i + 1, shingle_words)),
        )

    return let(split_on_whitespace(F.lower(text_column)), hash_shingles)


def _draw_weighted_samples(term_weights: DataFrame, samples: int) -> DataFrame:
    """Return a row per candidate (`term`, `slot`) pair, with score and sample packed into `entry`.

    The algorithm quantizes the log weight into steps of width r ~ Gamma(2), shifted by a uniform
    offset. A term's score is c ~ Gamma(2) divided by the upper bound of the step containing its
    weight. The score occupies the high bits of `entry`, so entries sort by score first.

    The sum of two exponentials is Gamma(2), and the first one's fraction of the sum is uniform and
    independent of the sum. So c = e1 + e2, u2 = e1 / c, r = -ln(u1 u2), and the offset is
    -ln(u1) / r. Step 0 then spans u1 to 1 / u2 with score e1, and later steps score at least
    e1 u1 / weight. Most terms can therefore be pruned with one hash and no logarithms.
    """
    weight, scale, e1, u2, r, step = map(
        F.col, ("weight", "scale", "e1", "u2", "r", "step")
    )
    hash_value = F.xxhash64(F.col("term").bitwiseXOR(F.col("slot")))
    e1_lower_bound, u1 = _hash_to_uniforms(hash_value)
    e2 = -F.log(_hash_to_uniforms(F.xxhash64(hash_value))[0])
    is_repeated = weight > 1
    is_past_step_zero = weight * u2 >= 1
    nonzero_step = F.floor(F.log(weight * u2) / r) + 1

    sample = F.when(
        scale > 0, F.pmod(F.xxhash64(hash_value, step), 256**SAMPLE_BYTES)
    ).otherwise(0)
    entry = (
        F.shiftleft((F.col("score") * 2.0**40).cast("long"), 8 * SAMPLE_BYTES) + sample
    )
    return (
        term_weights.withColumn("own_scale", scale / weight)
        .withColumn("slot", F.explode(F.lit(list(range(samples)))))
        .filter(
            e1_lower_bound * F.when(is_repeated, u1).otherwise(1.0) * F.col("own_scale")
            < 1
        )
        .withColumn("e1", -F.log(1 - e1_lower_bound))
        .withColumn("u2", F.when(is_repeated, e1 / (e1 + e2)))
        .withColumn("r", F.when(is_past_step_zero, -F.log(u1 * u2)))
        .withColumn("step", F.when(is_past_step_zero, nonzero_step).otherwise(0))
        .withColumn(
            "score", e1 * F.when(step > 0, F.exp(-r * step)).otherwise(1.0) * scale
        )
        .withColumn("entry", F.when(F.col("score") < 1, entry))
    )


def _hash_to_uniforms(hash_value: Column) -> tuple[Column, Column]:
    """Convert the two halves of a 64-bit hash to uniform values in the open interval (0, 1)."""
    high = F.shiftrightunsigned(hash_value, 32)
    low = hash_value.bitwiseAND(2**32 - 1)
    return (high + 0.5) * 2.0**-32, (low + 0.5) * 2.0**-32
