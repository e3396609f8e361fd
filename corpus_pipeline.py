"""Pipeline that turns raw documents into shuffled training shards.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output and the corpus directory, which also
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
See :mod:`pestle.llm` and each stage's operator for how nulls, duplicate rows, empty tables and
extra columns are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pestle.llm.decontamination import drop_contaminated
from pestle.llm.mixing import build_cyclic_weights, mix_sources
from pestle.llm.reports import (
    SHARDS,
    TOXICITY_THRESHOLD,
    WEIGHT_CYCLE,
    read_table,
    read_training_labels,
)
from pestle.llm.sharding import shuffle_into_shards, write_shards
from pestle.llm.simhash import drop_near_duplicates
from pestle.llm.toxicity import drop_toxic, fit_toxicity
from pestle.session import build_session
from pestle.storage import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep all of them if their labels are insufficient to train a model."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_training_labels(spark, sf_dir)),
        threshold=TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain an entire shorter benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights. Null is treated as its own source."""
    return mix_sources(docs, build_cyclic_weights(docs, WEIGHT_CYCLE))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    (first_name, first_stage), *middle_stages, (last_name, last_stage) = STAGES
    with Scratch(spark) as scratch:
        docs = scratch.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir),
            first_name,
        )
        for name, stage in middle_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shuffled training shards."
    )
    parser.add_argument(
        "corpus_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder for the shards; must not exist yet")
    options = parser.parse_args()
    write_shards(
        run(build_session("corpus pipeline"), options.corpus_dir), options.output_dir
    )


if __name__ == "__main__":
    main()
