"""Packet handlers for the distributed Gibbs sampler of the Pitman-Yor language model.

State is partitioned into three kinds of group, none of which is skewed by a frequent word or pair:

- A *block* holds documents and sends each of its distinct words and pairs once.
- A *pair shard* holds a hash partition of the (context, word) pairs and samples their table
  counts. A frequent context's restaurant is therefore spread across all pair shards.
- A *word shard* holds a hash partition of the words. It tracks each word's restaurant size (as a
  context) and its seating in the root restaurant (as a dish).

A pair with a single customer always has a single table, so only repeated pairs are sampled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.packets import PacketType, take_records, make_counter_packet
from tillbook.llm.seating import sample_table_counts
from tillbook.llm.token_blocks import TokenBlock, number
from tillbook.llm.words import mix64

_TABLE_COUNT_FIELDS = [("word", "u8"), ("as_context", "f4"), ("as_dish", "f4")]

BLOCK = PacketType("block", "u1")
# Requests from blocks to shards.
PAIR_COUNTS = PacketType(
    "pair_counts", [("context", "u8"), ("word", "u8"), ("count", "u4")]
)
WORD_COUNTS = PacketType("word_counts", [("word", "u8"), ("count", "u4")])
# Pair shard state. A repeated pair stores its context and word as indices into PAIR_WORDS.
# Requester packets map each record sent by a block to the index of its response.
PAIRS = PacketType("pairs", [("context", "i4"), ("word", "i4"), ("customers", "i8")])
PAIR_WORDS = PacketType("pair_words", "u8")
PAIR_REQUESTERS = PacketType("pair_askers", "i4")
PAIR_SAMPLES = PacketType("pair_samples", "f4")
# Word shard state. The table counts in WORDS cover only singleton pairs (one customer).
WORDS = PacketType("words", [*_TABLE_COUNT_FIELDS, ("count", "i8")])
WORD_REQUESTERS = PacketType("word_askers", "i4")
WORD_SAMPLES = PacketType("word_samples", [("backoff", "f4"), ("at_root", "f4")])
# Exchanged between pair shards and word shards.
SINGLETON_TABLE_COUNTS = PacketType("lone_tables", _TABLE_COUNT_FIELDS)
TABLE_COUNTS = PacketType("tables", _TABLE_COUNT_FIELDS)
DRAWS = PacketType("draws", [("as_context", "f4"), ("as_dish", "f4")])
# Responses from shards to blocks.
PAIR_RESPONSES = PacketType("pair_answers", "f4")

Packets = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RootRestaurantStats:
    """Global root restaurant statistics that each word shard needs to sample its partition."""

    table_weight: float
    spare_per_word: float


@dataclass(frozen=True)
class FranchiseSampler:
    """Gibbs sampler steps for the given hyperparameters and number of shards of each kind."""

    discount: float
    strength: float
    samples: int
    seed: int
    shards: int

    @property
    def word_answers(self) -> PacketType:
        """Packet type for a word's count and its per-sample backoff weight and root probability."""
        per_sample = ("f4", (self.samples,))
        fields = [("count", "i8"), ("backoff", *per_sample), ("at_root", *per_sample)]
        return PacketType("word_answers", fields)

    def count_pairs(self, shards: range, block_id: int, packets: pa.Table) -> Packets:
        """Send a block's distinct pairs that hash to `shards`, with their training counts."""
        block = TokenBlock.from_bytes(BLOCK.read(packets))
        keys = _block_pair_keys(block)
        shard_ids = self._owners(keys)
        selected = np.flatnonzero(
            (shards.start <= shard_ids) & (shard_ids < shards.stop)
        )
        keys, indices = number(keys[selected])
        positions = _find_representative_positions(indices, len(keys), selected)
        counts = np.bincount(indices[block.is_training[selected]], minlength=len(keys))
        contexts, words = (
            block.words[block.tokens[pos]] for pos in (positions - 1, positions)
        )
        pairs = PAIR_COUNTS.records(contexts, words, counts)
        yield PAIR_COUNTS.send(block_id, shard_ids[positions], pairs)

    def count_words(self, block_id: int, packets: pa.Table) -> Packets:
        """Send a block's distinct words to their shards, with their training counts."""
        block = TokenBlock.from_bytes(BLOCK.read(packets))
        counts = np.bincount(
            block.tokens[block.is_training], minlength=len(block.words)
        )
        words = WORD_COUNTS.records(block.words, counts)
        yield WORD_COUNTS.send(block_id, self._owners(block.words), words)

    def open_pair_shard(self, shard: int, packets: pa.Table) -> Packets:
        """Aggregate pair counts, record each pair's requesters, and initialise table counts."""
        requests = PAIR_COUNTS.read(packets)
        keys, indices = number(_pair_keys(requests["context"], requests["word"]))
        positions = _find_representative_positions(
            indices, len(keys), np.arange(len(indices))
        )
        contexts = requests["context"][positions]
        words = requests["word"][positions]
        customers = np.bincount(indices, requests["count"]).astype(np.int64)

        repeated = np.flatnonzero(customers > 1)
        response_indices = (customers > 0).astype(np.int32)
        response_indices[repeated] = 2 + np.arange(len(repeated))
        yield PAIR_REQUESTERS.keep(
            shard, PAIR_COUNTS.senders(packets), response_indices[indices]
        )

        vocab, singletons = _dictionary_encode_pairs(
            contexts, words, customers, customers == 1
        )
        yield self._send_tables(
            SINGLETON_TABLE_COUNTS, shard, vocab, singletons, singletons["customers"]
        )
        vocab, pairs = _dictionary_encode_pairs(contexts, words, customers, repeated)
        yield PAIR_WORDS.send(shard, shard, vocab)
        yield PAIRS.send(shard, shard, pairs)
        tables = np.round(pairs["customers"] ** self.discount)
        yield self._send_tables(TABLE_COUNTS, shard, vocab, pairs, tables)

    def open_word_shard(self, shard: int, packets: pa.Table) -> Packets:
        """Aggregate word counts and singleton table counts, and record each word's requesters."""
        requests = WORD_COUNTS.read(packets)
        singletons = SINGLETON_TABLE_COUNTS.read(packets)
        words, indices = number(requests["word"])
        counts = np.bincount(indices, requests["count"])
        is_known = counts > 0
        response_indices = np.cumsum(is_known) * is_known
        yield WORD_REQUESTERS.keep(
            shard, WORD_COUNTS.senders(packets), response_indices[indices]
        )

        words = words[is_known]
        _, as_context, as_dish = _sum_table_counts(words, singletons)
        yield WORDS.send(
            shard, shard, WORDS.records(words, as_context, as_dish, counts[is_known])
        )
        yield make_counter_packet("tokens", counts.sum())
        yield make_counter_packet("distinct", len(words))

    def seat_root(
        self, root_stats: RootRestaurantStats, sweep: int, shard: int, packets: pa.Table
    ) -> Packets:
        """Resample the root's table counts and draw the variables that the pair shards need.

        The contexts' tables are the root's customers. The draws are the root's word distribution,
        as Gamma variables that the receivers normalise, and one auxiliary Gamma variable per
        context that makes its dishes conditionally independent.
        """
        rng = np.random.default_rng([self.seed, sweep, shard, 0])
        words = WORDS.read(packets)
        received_counts = TABLE_COUNTS.read(packets)
        indices, as_context, as_dish = _sum_table_counts(words["word"], received_counts)
        context_tables = words["as_context"] + as_context
        customers = words["as_dish"].astype(np.int64) + as_dish
        weights = np.full(len(words), root_stats.table_weight)
        tables = sample_table_counts(customers, weights, self.discount, rng)

        discounted_counts = customers - self.discount * tables
        backoff = (self.strength + self.discount * context_tables) / (
            self.strength + words["count"]
        )
        yield WORD_SAMPLES.send(
            sweep, shard, WORD_SAMPLES.records(backoff, discounted_counts)
        )

        masses = rng.standard_gamma(discounted_counts + root_stats.spare_per_word)
        rates = rng.standard_gamma(self.strength / self.discount + context_tables)
        draws = DRAWS.records(self.discount * rates[indices], masses[indices])
        yield DRAWS.send(shard, TABLE_COUNTS.senders(packets), draws)
        yield make_counter_packet("customers", customers.sum())
        yield make_counter_packet("tables", tables.sum())
        yield make_counter_packet("mass", masses.sum())

    def seat_pairs(
        self, root_mass: float, sweep: int, shard: int, packets: pa.Table
    ) -> Packets:
        """Resample the table counts of repeated pairs and send the totals to the word shards."""
        rng = np.random.default_rng([self.seed, sweep, shard, 1])
        words = PAIR_WORDS.read(packets)
        pairs = PAIRS.read(packets)
        draws = DRAWS.answers(packets, self._owners(words))
        root_probs = draws["as_dish"].astype(float) / root_mass
        weights = draws["as_context"][pairs["context"]] * root_probs[pairs["word"]]
        tables = sample_table_counts(pairs["customers"], weights, self.discount, rng)
        yield PAIR_SAMPLES.send(sweep, shard, tables)
        yield self._send_tables(TABLE_COUNTS, shard, words, pairs, tables)

    def answer_pairs(self, shard: int, packets: pa.Table) -> Packets:
        """Send the blocks each pair's discounted count: customers - discount * mean table count."""
        customers = PAIRS.read(packets)["customers"]
        mean_tables = (
            PAIR_SAMPLES.read(packets)
            .reshape(self.samples, len(customers))
            .mean(axis=0)
        )
        responses = np.append(
            [0, 1 - self.discount], customers - self.discount * mean_tables
        )
        responses = responses.astype(PAIR_RESPONSES.record)[
            PAIR_REQUESTERS.read(packets)
        ]
        yield PAIR_RESPONSES.send(shard, PAIR_REQUESTERS.senders(packets), responses)

    def answer_words(
        self,
        base_masses: Sequence[float],
        total_masses: Sequence[float],
        shard: int,
        packets: pa.Table,
    ) -> Packets:
        """Send word statistics to the blocks, given the root's base and total mass per sample."""
        counts = WORDS.read(packets)["count"]
        samples = WORD_SAMPLES.read(packets).reshape(self.samples, len(counts)).T
        responses = np.zeros(1 + len(counts), self.word_answers.record)
        responses["count"][1:] = counts
        responses["backoff"] = np.vstack([np.ones(self.samples), samples["backoff"]])
        discounted_counts = np.vstack([np.zeros(self.samples), samples["at_root"]])
        responses["at_root"] = (discounted_counts + base_masses) / total_masses
        responses = take_records(responses, WORD_REQUESTERS.read(packets))
        yield self.word_answers.send(shard, WORD_REQUESTERS.senders(packets), responses)

    def score_block(self, unigram_total: float, _: int, packets: pa.Table) -> Packets:
        """Yield a block's documents with their known-token counts and summed log probabilities."""
        block = TokenBlock.from_bytes(BLOCK.read(packets))
        contexts, tokens = block.contexts, block.tokens
        keys, indices = number(_block_pair_keys(block))
        words = self.word_answers.answers(packets, self._owners(block.words))
        counts = words["count"]

        discounted_counts = PAIR_RESPONSES.answers(packets, self._owners(keys))[indices]
        probabilities = discounted_counts / (self.strength + counts)[contexts]
        for backoff, root_probs in zip(
            words["backoff"].T.astype(float), words["at_root"].T.copy()
        ):
            probabilities += (backoff / self.samples)[contexts] * root_probs[tokens]

        token_metrics = {
            "n_known": (counts > 0).astype(np.int64)[tokens],
            "unigram_score": np.log10((counts + 0.5) / unigram_total)[tokens],
            "score": np.log10(np.minimum(probabilities, 1)),
        }
        documents = block.documents
        for name, per_token in token_metrics.items():
            documents = documents.append_column(
                name, pa.array(block.sum_per_document(per_token))
            )
        yield from documents.to_batches()

    def _owners(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.shards) >> 32).astype(np.int32)

    def _send_tables(
        self,
        packet_type: PacketType,
        shard: int,
        words: np.ndarray,
        pairs: np.ndarray,
        tables: np.ndarray,
    ) -> pa.RecordBatch:
        sums = [
            np.bincount(pairs[field], tables, len(words))
            for field in ("context", "word")
        ]
        return packet_type.send(
            shard, self._owners(words), packet_type.records(words, *sums)
        )


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts) + words


def _block_pair_keys(block: TokenBlock) -> np.ndarray:
    """Compute `_pair_keys` for every token in a block."""
    return mix64(block.words)[block.contexts] + block.words[block.tokens]


def _find_representative_positions(
    indices: np.ndarray, n_distinct: int, positions: np.ndarray
) -> np.ndarray:
    """Return the position of one occurrence of each distinct value."""
    representatives = np.empty(n_distinct, np.int64)
    representatives[indices] = positions
    return representatives


def _dictionary_encode_pairs(
    contexts: np.ndarray, words: np.ndarray, customers: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary of the `selected` pairs, and those pairs encoded as indices into it."""
    vocab, indices = number(np.append(contexts[selected], words[selected]))
    return vocab, PAIRS.records(*np.split(indices, 2), customers[selected])


def _sum_table_counts(words: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each record's index in sorted `words`, and per-word context and dish table totals."""
    indices = np.searchsorted(words, records["word"])
    sums = (
        np.bincount(indices, records[field], len(words))
        for field in ("as_context", "as_dish")
    )
    return indices, *(tables.astype(np.int64) for tables in sums)
