"""Count the tokens in each document without materialising its token ids.

A corpus has far fewer distinct pre-tokens than words, so the tokenizer runs once per distinct
pre-token in the corpus. A document's token count is then the sum of frequency times piece count
over its pre-tokens. The join is split by frequency to avoid skew: the most frequent pre-tokens,
which would be hot keys and account for most rows, are broadcast and joined map-side. Only the
remaining rare pre-tokens are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tokenizer import SharedTokenizer
from tillbook.llm.words import Words, iter_chunk_slices, split_batches
from tillbook.plans.scratch import materialize, shuffle_cleanup

_MAX_BROADCAST_PRE_TOKEN_LENGTH = 64
_BINS_PER_DOUBLING = 8
_CHUNKS_PER_AGGREGATION = 16
_FREQUENCIES_SCHEMA = (
    "struct<common_tokens: long, pre_token: array<binary>, times: array<long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_limit: int = 250_000
) -> DataFrame:
    """Return each document's `doc_id`, UTF-8 size (`n_bytes`) and token count (`n_tokens`).

    Counts match the `tokenizers` library for the file at `tokenizer_path`, without added special
    tokens, truncation or padding. Up to `broadcast_limit` pre-tokens of at most 64 bytes are
    broadcast; the limit affects performance but never the result.

    Null text is treated as empty, with zero bytes and tokens. Long texts are counted in full. Each
    input row produces one output row, even with null or duplicate ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.read(spark, tokenizer_path)
    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    with shuffle_cleanup(spark):
        vocabulary = materialize(_build_vocabulary(texts, tokenizer))
        doc_counts = materialize(
            _count_frequencies(
                texts, tokenizer, _select_most_frequent(vocabulary, broadcast_limit)
            )
        )

    rare_token_counts = (
        doc_counts.select("row", F.inline(F.arrays_zip("pre_token", "times")))
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens"))
    )
    return doc_counts.join(rare_token_counts, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.expr("common_tokens + coalesce(rare_tokens, 0) AS n_tokens"),
    )


def _build_vocabulary(texts: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each distinct `pre_token` with its number of `occurrences` and `pieces`."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in split_batches(batches):
            partial_counts.append(
                tokenizer.load().pre_tokens(batch["text"]).values.value_counts()
            )
            if len(partial_counts) == _CHUNKS_PER_AGGREGATION:
                yield from _add_up(partial_counts)
                partial_counts = []
        yield from _add_up(partial_counts) if partial_counts else ()

    @F.arrow_udf("long")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.load().count_pieces(pre_tokens))

    return (
        texts.select("text")
        .mapInArrow(count_pre_tokens, "pre_token binary, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _add_up(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
    table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
    totals = table.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    columns = {
        "pre_token": totals["values"].cast(pa.binary()),
        "occurrences": totals["counts_sum"],
    }
    return pa.table(columns).to_batches()


def _select_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Select up to `limit` most frequent short pre-tokens, using a histogram to avoid a sort."""
    candidates = vocabulary.filter(
        F.length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_LENGTH
    )
    freq_bin = F.floor(_BINS_PER_DOUBLING * F.log2("occurrences"))
    for bin_index, count in sorted(
        candidates.groupBy(freq_bin).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            candidates = candidates.filter(freq_bin > bin_index)
            break
    return candidates.select("pre_token", "pieces").toArrow()


def _count_frequencies(
    texts: DataFrame, tokenizer: SharedTokenizer, most_frequent: pa.Table
) -> DataFrame:
    """Return, per `row` id, the token count from frequent pre-tokens and the counts of the rest."""
    lookup = texts.sparkSession.sparkContext.broadcast(most_frequent.combine_chunks())

    @F.arrow_udf(_FREQUENCIES_SCHEMA)
    def compute_frequencies(text_batch: pa.Array) -> pa.Array:
        parts = (
            tokenizer.load().pre_tokens(text_batch[chunk])
            for chunk in iter_chunk_slices(text_batch)
        )
        return pa.concat_arrays(
            [_join_most_frequent(part, lookup.value) for part in parts]
        )

    return texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        compute_frequencies("text").alias("found"),
    ).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_bytes", "found.*"
    )


def _join_most_frequent(pre_tokens: Words, most_frequent: pa.Table) -> pa.StructArray:
    distinct, indices = pre_tokens.distinct()
    distinct = distinct.cast(pa.binary())
    # Build the hash table on the smaller side: this chunk's pre-tokens, not the broadcast table.
    matches = pc.index_in(most_frequent["pre_token"], distinct).fill_null(-1).to_numpy()
    piece_counts = np.full(len(distinct), -1)
    piece_counts[matches[matches >= 0]] = most_frequent["pieces"].to_numpy()[
        matches >= 0
    ]

    piece_counts = piece_counts[indices]
    running_total = np.append(0, np.cumsum(np.maximum(piece_counts, 0)))
    is_rare = piece_counts < 0
    pair_keys = pre_tokens.text_numbers[is_rare] << 32 | indices[is_rare]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    offsets = np.searchsorted(
        pair_keys >> 32, np.arange(len(pre_tokens.bounds))
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(running_total[pre_tokens.bounds])),
            pa.ListArray.from_arrays(offsets, distinct.take(pair_keys & 0xFFFFFFFF)),
            pa.ListArray.from_arrays(offsets, counts),
        ],
        ["common_tokens", "pre_token", "times"],
    )
