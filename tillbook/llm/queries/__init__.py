"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import mixing
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.exact_duplicates import find_exact_duplicates
from tillbook.llm.html_extraction import extract_main_text
from tillbook.llm.language_model import score_documents
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.tables import fold_index, read_corpus_table, resolve_tokenizer_path
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_shards import write_token_shards
from tillbook.llm.toxicity import fit_toxicity
from tillbook.plans.scratch import create_scratch_path

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the size of the corpus."""
    sizes = mixing.measure_sizes(read_corpus_table(spark, data_dir, "documents"))
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(sizes, weights, [MIX_BUDGET], MAX_EPOCHS)
    return mixing.count_copies(sizes, plan, MIX_BUDGET).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = create_scratch_path(spark, "tokens")
    shards = write_token_shards(
        docs, path, resolve_tokenizer_path(TOKENIZER), EOS_TOKEN_ID
    )
    return shards.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels for testing."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = fold_index() == TOXICITY_TEST_FOLD
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrase positions and all detected license labels."""
    licenses = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct("phrases.label"))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a language model trained on 80% of them and with a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, fold_index() != LANGUAGE_MODEL_TEST_FOLD).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
