"""License detection with an exact set-similarity join, using only built-in Spark functions.

Texts are split into blocks, and blocks and templates are treated as sets of normalized words. A
block matches a template if it contains at least a given fraction of the template's words. The
PPJoin filters (Xiao et al., 2008) find all matching pairs without a cross join:

- Words are ordered by the number of blocks that contain them, rarest first.
- Prefix filter: two sets with enough overlap must share a word in their prefixes, so only the
  prefixes are joined.
- Length filter: prunes blocks with fewer template words than the required overlap.
- Positional filter: prunes pairs with too few words left after their first shared word.

Only the templates are broadcast, and no text is shuffled.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.license_templates import PHRASES, TEMPLATES
from tillbook.llm.words import PLAIN_WORD_PATTERN, lower_ascii, plain_words
from tillbook.plans.scratch import materialize

# A block ends at a blank line or at a line ending in sentence punctuation, so a notice wrapped
# over several lines stays in one block.
_BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*+\n"
_INDEX_SCHEMA = (
    "rank int, label string, template array<int>, template_place int, needed int"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return one row per document with the licenses detected in its text.

    `templates` and `phrases` are (label, text) pairs. A block matches a template if it contains at
    least a `threshold` fraction of the template's distinct words, in any order. A phrase must
    match word for word. The output columns are:

    - `doc_id` and `n_words`;
    - `phrases`: the zero-based `word` offset and `label` of each phrase match;
    - `matches`: the zero-based `block` index, `label` and `containment` of each template match;
    - `labels`: the sorted, distinct labels from both;
    - `score`: 1 if any phrase matches, otherwise the highest containment, or 0 with no matches.

    Null or empty texts have no words and no matches, and long texts are not truncated. Templates
    and phrases without words match nothing. Each input row produces one output row, even if ids
    are null or duplicated. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    word_sets = [
        (label, set(words)) for label, text in templates if (words := _tokenize(text))
    ]
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    features = materialize(_extract_text_features(docs, vocabulary, phrases))

    blocks = features.select("row", F.posexplode("blocks").alias("block", "words"))
    matches = (
        _similarity_join(
            blocks,
            word_sets,
            _sort_vocabulary_by_frequency(blocks, vocabulary),
            threshold,
        )
        .groupBy("row")
        .agg(F.collect_list(F.struct("block", "label", "containment")).alias("matches"))
    )
    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return (
        features.join(matches, "row", "left")
        .withColumn("matches", F.sort_array(F.coalesce("matches", F.array())))
        .select(
            "doc_id",
            "n_words",
            "phrases",
            "matches",
            F.sort_array(F.array_union("phrases.label", "matches.label")).alias(
                "labels"
            ),
            F.when(F.size("phrases") > 0, 1.0)
            .otherwise(max_containment)
            .alias("score"),
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(PLAIN_WORD_PATTERN, text.encode().lower().decode())


def _extract_text_features(
    docs: DataFrame, vocabulary: list[str], phrases: Sequence[tuple[str, str]]
) -> DataFrame:
    """Extract each document's word count, phrase matches and per-block word sets.

    Words outside the template vocabulary are dropped because they cannot affect containment.
    """
    blocks = F.transform(F.split(lower_ascii("text"), _BLOCK_END_PATTERN), plain_words)
    tokenized = docs.select("doc_id", blocks.alias("blocks")).withColumn(
        "words", F.flatten("blocks")
    )
    positions = [
        _find_phrase_positions(label, words)
        for label, text in phrases
        if (words := _tokenize(text))
    ]
    empty_positions = F.array().cast("array<struct<word: long, label: string>>")

    def filter_to_vocabulary(block: Column) -> Column:
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(F.concat(empty_positions, *positions)).alias("phrases"),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _find_phrase_positions(label: str, phrase: list[str]) -> Column:
    """Return the offset and label of each occurrence of `phrase` in the `words` column."""
    starts = F.filter(
        F.sequence(F.lit(1), F.size("words")),
        lambda start: F.slice("words", start, len(phrase)) == F.lit(phrase),
    )
    return F.transform(
        F.when(F.array_contains("words", phrase[-1]), starts).otherwise(F.array()),
        lambda start: F.struct(
            (start - 1).cast("long").alias("word"), F.lit(label).alias("label")
        ),
    )


def _sort_vocabulary_by_frequency(
    blocks: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the vocabulary by the number of corpus blocks containing each word, rarest first."""
    words = blocks.select(F.explode("words").alias("word"))
    block_counts = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: block_counts.get(word, 0))


def _similarity_join(
    blocks: DataFrame,
    templates: list[tuple[str, set[str]]],
    sorted_vocab: list[str],
    threshold: float,
) -> DataFrame:
    """Return each matching (block, template) pair exactly once."""
    rank_by_word = {word: pos for pos, word in enumerate(sorted_vocab, start=1)}
    index_rows = []
    for label, words in templates:
        ranks, min_overlap = sorted(map(rank_by_word.get, words)), math.ceil(
            round(threshold * len(words), 9)
        )
        prefix = ranks[: len(ranks) - min_overlap + 1]
        index_rows += [
            (rank, label, ranks, pos, min_overlap) for pos, rank in enumerate(prefix)
        ]
    prefix_index = blocks.sparkSession.createDataFrame(index_rows, _INDEX_SCHEMA)
    indexed_words = sorted({sorted_vocab[entry[0] - 1] for entry in index_rows})
    min_block_size = min((entry[-1] for entry in index_rows), default=1)

    vocab_array = F.lit(sorted_vocab).cast("array<string>")
    ranks = F.sort_array(
        F.transform(
            "words", lambda word: F.array_position(vocab_array, word).cast("int")
        )
    )
    prefix = F.slice("ranks", 1, F.size("ranks") - min_block_size + 1)
    probes = (
        blocks.filter(F.size("words") >= min_block_size)
        .filter(F.exists("words", lambda word: word.isin(indexed_words)))
        .select("row", "block", ranks.alias("ranks"))
        .select("*", F.posexplode(prefix).alias("place", "rank"))
    )
    # The join emits a pair once per shared prefix word. Deduplicate by keeping only the first.
    return (
        probes.join(F.broadcast(prefix_index), "rank")
        .filter("size(ranks) >= needed")
        .filter("least(size(ranks) - place, size(template) - template_place) >= needed")
        .withColumn("shared", F.array_intersect("template", "ranks"))
        .filter("array_min(shared) = rank AND size(shared) >= needed")
        .selectExpr(
            "row", "block", "label", "size(shared) / size(template) AS containment"
        )
    )
