"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

Each context word has a Chinese restaurant process whose customers are the words that follow it.
Each table in these restaurants is a customer of the shared root restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word:

    P(w | u) = (c_uw - d t_uw + (s + d t_u) P_root(w)) / (s + c_u)

where c counts customers, t counts tables, d is the discount and s is the strength. Seating
arrangements are drawn by blocked Gibbs sampling. Given a draw of the root distribution and one
auxiliary variable per context, all bigrams are independent and are sampled in parallel across
shards. Given their table counts, so are the root's words. A token's probability is its predictive
probability averaged over the samples.

The model covers every bigram in the corpus and stays distributed: only a few aggregates are
collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.packets import (
    PACKET_SCHEMA,
    PacketStore,
    shuffle_and_apply,
    map_packets,
    make_counter_packet,
)
from tillbook.llm.restaurants import (
    BLOCK,
    DRAWS,
    SINGLETON_TABLE_COUNTS,
    PAIRS,
    PAIR_RESPONSES,
    PAIR_REQUESTERS,
    PAIR_SAMPLES,
    PAIR_WORDS,
    TABLE_COUNTS,
    WORDS,
    WORD_REQUESTERS,
    WORD_SAMPLES,
    FranchiseSampler,
    RootRestaurantStats,
)
from tillbook.llm.token_blocks import iter_token_blocks
from tillbook.llm.workers import ship_package
from tillbook.plans.scratch import materialize, shuffle_cleanup

# To reduce peak disk usage, the largest shuffles run in waves, each covering a subset of receivers.
_MAX_WAVES = 3
_MIN_SHARDS_PER_WAVE = 16


def score_documents(
    docs: DataFrame,
    is_training: Column | None = None,
    discount: float = 0.85,
    strength: float = 5.0,
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    task_tokens: int = 1_500_000,
) -> DataFrame:
    """Train on the rows of `docs` where `is_training` is true (default: all), then score every row.

    Documents are tokenised on whitespace and given one end token; words are identified by 64-bit
    hashes. The sampler runs `burn_in` sweeps followed by `samples` sampling sweeps. Each task
    processes about `task_tokens` tokens at a time. Scores are deterministic for the same arguments.
    The output columns are:

    - `doc_id`, `is_training`, `n_tokens`, and `n_known` (the number of in-vocabulary tokens);
    - `train_tokens`: the total number of tokens in the training set;
    - `score` and `perplexity`: the text's log10 probability and per-token perplexity;
    - `unigram_score`: a baseline log10 probability from a unigram model with add-0.5 smoothing.

    Null or empty text has only the end token, and long texts are scored in full. A null
    `is_training` is treated as false; with no training data, every score is 0. Each input row is
    counted separately and produces one output row, even if ids are null or duplicated. Other
    columns are ignored.
    """
    if not (0 < discount < 1 and strength > 0 and samples > 0):
        raise ValueError(
            "discount must be between 0 and 1, and strength and samples positive"
        )
    spark = docs.sparkSession
    ship_package(spark)
    training_flag = (
        F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    )
    texts = docs.select("doc_id", training_flag.alias("is_training"), "text")
    store = PacketStore(spark)
    with shuffle_cleanup(spark):
        blocks = texts.mapInArrow(partial(_pack_blocks, task_tokens), PACKET_SCHEMA)
        num_shards = math.ceil(store.add(blocks, ["tokens"])["tokens"] / task_tokens)
        sampler = FranchiseSampler(
            discount, strength, samples, seed, max(num_shards, 1)
        )
        train_tokens, vocab_size = _count_ngrams(store, sampler)
        _run_gibbs_sampler(store, sampler, vocab_size, burn_in)
        scores = _compute_scores(
            store, sampler, texts, train_tokens + (vocab_size + 1) / 2
        )
    return scores.withColumns(
        {
            "train_tokens": F.lit(train_tokens).cast("long"),
            "perplexity": F.pow(10, -F.col("score") / F.col("n_tokens")),
        }
    )


def _pack_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 24
    for block_id, block in enumerate(
        iter_token_blocks(batches, block_tokens), first_id
    ):
        yield BLOCK.send(block_id, block_id, block.to_bytes())
        yield make_counter_packet("tokens", len(block.tokens))


def _split_into_waves(num_shards: int) -> list[range]:
    wave_size = max(math.ceil(num_shards / _MAX_WAVES), _MIN_SHARDS_PER_WAVE)
    return [
        range(start, start + wave_size) for start in range(0, num_shards, wave_size)
    ]


def _count_ngrams(store: PacketStore, sampler: FranchiseSampler) -> tuple[int, int]:
    """Aggregate n-gram counts into shards. Return the training token count and vocabulary size."""
    blocks, totals = store.get(BLOCK), Counter()
    for wave in _split_into_waves(sampler.shards):
        bigrams = map_packets(blocks, partial(sampler.count_pairs, wave))
        store.add(shuffle_and_apply(bigrams, sampler.open_pair_shard))
    unigrams = map_packets(blocks, sampler.count_words).unionByName(
        store.get(SINGLETON_TABLE_COUNTS)
    )
    for wave in _split_into_waves(sampler.shards):
        wave_unigrams = unigrams.filter(
            F.col("receiver").between(wave.start, wave.stop - 1)
        )
        totals.update(
            store.add(
                shuffle_and_apply(wave_unigrams, sampler.open_word_shard),
                ["tokens", "distinct"],
            )
        )
    store.discard(SINGLETON_TABLE_COUNTS)
    return int(totals["tokens"]), int(totals["distinct"])


def _run_gibbs_sampler(
    store: PacketStore, sampler: FranchiseSampler, vocab_size: int, burn_in: int
) -> None:
    """Run the Gibbs sampler and store the responses to each block's bigram and unigram lookups."""
    discount = sampler.discount
    strength = sampler.strength
    rng = np.random.default_rng(sampler.seed)
    uniform_prob = 1 / (vocab_size + 1)
    counters = {"tables": vocab_size}
    backoff_masses = []
    normalisers = []
    for sweep in range(1 + burn_in + sampler.samples):
        # Bigrams already have an initial seating, so the first sweep only initialises the root.
        if sweep:
            bigrams = store.get(PAIRS, PAIR_WORDS, DRAWS)
            store.add(
                shuffle_and_apply(
                    bigrams, partial(sampler.seat_pairs, counters["mass"], sweep)
                )
            )
            store.discard(DRAWS)
        rate = rng.standard_gamma(strength / discount + counters["tables"])
        root_stats = RootRestaurantStats(
            discount * rate * uniform_prob,
            (strength + discount * counters["tables"]) * uniform_prob,
        )
        unigrams = store.get(WORDS, TABLE_COUNTS)
        root_packets = shuffle_and_apply(
            unigrams, partial(sampler.seat_root, root_stats, sweep)
        )
        counters = store.add(root_packets, ["customers", "tables", "mass"])
        store.discard(TABLE_COUNTS)
        if sweep <= burn_in:
            store.discard(PAIR_SAMPLES, WORD_SAMPLES)
        else:
            backoff_masses.append(
                (strength + discount * counters["tables"]) * uniform_prob
            )
            normalisers.append(strength + counters["customers"])
    store.discard(DRAWS, PAIR_WORDS)

    lookup_unigrams = partial(sampler.answer_words, backoff_masses, normalisers)
    for lookup_fn, state in (
        (sampler.answer_pairs, (PAIRS, PAIR_REQUESTERS, PAIR_SAMPLES)),
        (lookup_unigrams, (WORDS, WORD_REQUESTERS, WORD_SAMPLES)),
    ):
        store.add(shuffle_and_apply(store.get(*state), lookup_fn))
        store.discard(*state)


def _compute_scores(
    store: PacketStore,
    sampler: FranchiseSampler,
    texts: DataFrame,
    unigram_total: float,
) -> DataFrame:
    schema = (
        texts.drop("text")
        .schema.toNullable()
        .add("n_tokens", "long")
        .add("n_known", "long")
    )
    schema = schema.add("unigram_score", "double").add("score", "double")
    packet_types = (BLOCK, PAIR_RESPONSES, sampler.word_answers)
    packets = store.get(*packet_types)
    num_waves = len(_split_into_waves(sampler.shards))
    score_block = partial(sampler.score_block, unigram_total)
    block_wave = F.pmod(F.xxhash64("receiver"), F.lit(num_waves))
    scores = [
        materialize(
            shuffle_and_apply(packets.filter(block_wave == wave), score_block, schema)
        )
        for wave in range(num_waves)
    ]
    store.discard(*packet_types)
    return reduce(DataFrame.unionByName, scores)
