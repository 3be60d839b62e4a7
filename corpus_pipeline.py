"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is
the directory of the corpus tables. Every stage except the last preserves the ``documents`` schema.

All stages read texts without truncation, treat a null id like any other id, pass extra columns through
regardless of their names, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ontime.llm.decontamination import drop_contaminated
from ontime.llm.execution import materialize_and_release_shuffles
from ontime.llm.quality import drop_low_quality
from ontime.llm.queries import SHARDS, build_training_mixture
from ontime.llm.sharding import interleave_shards, write_shards
from ontime.llm.simhash import drop_near_duplicates
from ontime.llm.tables import read_corpus
from ontime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a threshold calibrated on the labelled documents.

    Null and empty texts are dropped, and a null language forms its own stratum. A score equal to the threshold
    passes. Duplicate rows are preserved.
    """
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Texts without words form one cluster. Null ids sort last, ties are broken by text hash, and duplicate rows
    are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    The containment threshold of 0.8 is inclusive. Null and empty texts are kept, and duplicate rows are either
    all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document once per epoch that samples from it.

    A partially sampled document is reduced to the blocks drawn in that epoch. Null is treated as its own source,
    texts without words are dropped, duplicate rows count separately, and ties in the seeded order are broken by id.
    """
    return build_training_mixture(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` so that every shard reflects the source mixture.

    All rows are assigned, including duplicates and rows with nulls. Ties are broken by a seeded hash.
    """
    return interleave_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("shards", help="new folder to write the shards to")
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus), args.shards)


if __name__ == "__main__":
    main()
