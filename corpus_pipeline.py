"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory of the tables
described in ``mansard.llm.queries``. Each stage's output is written to Parquet and read back by the
next, so losing an executor only requires recomputing part of one stage.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm import recipe
from mansard.llm.decontamination import decontaminate
from mansard.llm.hilbert import hilbert_shards, write_shards
from mansard.llm.jaccard import drop_near_duplicates
from mansard.queries.inputs import table
from mansard.scratch import drop_staged, stage_result, staging_scope
from mansard.session import get_cli_session


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic, including those with null text."""
    packed_docs = docs.select(F.struct("*").alias("row"), "text")
    return (
        recipe.score_quality(spark, packed_docs, sf_dir).filter("kept").select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight."""
    return recipe.build_mixture(spark, docs, sf_dir).draw(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``curve_index``, ``shard`` and ``slot``."""
    return hilbert_shards(docs, recipe.SHARD_DIMENSIONS, recipe.SHARDS)


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives an empty result."""
    docs = table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage_fn in STAGES:
        docs = stage_result(partial(stage_fn, spark, docs, sf_dir))
        drop_staged(previous_output)
        previous_output = docs
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out", help="a new folder for the shards and their bounds")
    args = parser.parse_args()
    spark = get_cli_session("corpus-pipeline")
    with staging_scope():
        write_shards(run(spark, args.tables), recipe.SHARD_DIMENSIONS, args.out)


if __name__ == "__main__":
    main()
