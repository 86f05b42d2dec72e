"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the input directory containing auxiliary tables.
Edge cases are handled by the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from snowline.llm import jobs
from snowline.llm.decontamination import drop_contaminated
from snowline.llm.mixing import expand_sampled_rows
from snowline.llm.sharding import assign_shards
from snowline.llm.simhash import drop_near_duplicates
from snowline.runtime import new_temp_path, write_and_reread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Null text is treated as empty."""
    return jobs.quality_classifier(spark, sf_dir).keep(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster. Texts with no words form one cluster; null-ID rows are kept."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark"), jobs.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a balanced mixture with a budget of half the corpus word count.

    A null source or language forms its own group. Texts with no words are dropped.
    """
    return expand_sampled_rows(jobs.balanced_mixture(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, replacing any existing columns with those names."""
    return assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to a new Parquet table under `output_dir`."""
    output_dir = output_dir or new_temp_path(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}.parquet"
        )
    return docs
