"""Pipeline that converts raw documents into training-ready token shards.

Each stage takes a session, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. All stages but the last preserve the input columns, regardless of
their names. Every stage treats null text as empty, processes long texts without truncation, and
returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import mixing, queries
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.tables import fold_index, read_corpus_table, resolve_tokenizer_path
from tillbook.llm.token_shards import write_token_shards
from tillbook.llm.toxicity import fit_toxicity
from tillbook.llm.workers import configure_arrow_batch_size
from tillbook.plans.scratch import materialize, shuffle_cleanup, create_scratch_path
from tillbook.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Duplicate rows get the same outcome."""
    configure_arrow_batch_size(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        fold_index() != queries.TOXICITY_TEST_FOLD
    )
    return fit_toxicity(docs, labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of exact and near duplicates."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows get the same outcome."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, to match the source weights.

    Null is treated as its own source, and rows that share an id are sampled equally often.
    """
    sizes = mixing.measure_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, queries.SOURCE_WEIGHTS)
    plan = mixing.plan_mix(sizes, weights, [queries.MIX_BUDGET], queries.MAX_EPOCHS)
    return mixing.apply_mix(docs, plan, queries.MIX_BUDGET)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows as token shards to `output` or a scratch path, and return the shard index."""
    configure_arrow_batch_size(spark)
    path = output or create_scratch_path(spark, "tokens")
    return write_token_shards(
        docs, path, resolve_tokenizer_path(queries.TOKENIZER), queries.EOS_TOKEN_ID
    ).index()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply `STAGES` to `documents`, and return the index of the token shards at `output`.

    Each stage's result is materialized as Parquet in the shared directory for the next to read.
    """
    *selection_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with shuffle_cleanup(spark):
        for _, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize(write_stage(spark, docs, sf_dir, output))


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    args = parser.parse_args()
    index = run(build_session("corpus-pipeline"), args.data, args.output)
    index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
