"""Jobs that run the corpus operators on an input folder with production settings.

The folder contains the Parquet tables `documents` (doc_id, text, lang, source), `labels` (doc_id, quality),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.llm.decontamination import contamination_report
from snowline.llm.language_model import train_language_model
from snowline.llm.mixing import Marginal, build_mixture, vocabulary_topic, word_count
from snowline.llm.neighbours import nearest_neighbours
from snowline.llm.passages import PassageFinder
from snowline.llm.quality import Classifier, train_classifier
from snowline.llm.sharding import assign_shards
from snowline.llm.simhash import near_duplicate_groups
from snowline.llm.token_counts import count_tokens
from snowline.llm.warc import payload_inventory, write_pages
from snowline.runtime import new_temp_path
from snowline.sources.inputs import table_path

CONTEXT_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
BENCHMARK_WINDOW = 10
SHARDS = 24
TOPICS = 8
# Target shares are proportional to token count raised to this power, upweighting small sources, languages and topics.
MIXING_EXPONENT = 0.7
MIXING_BUDGET = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold`, assigned deterministically by the CRC-32 of its id as a string.

    Returns null for a null id, so those rows are scored but never used for training.
    """
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def quality_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Train a classifier on the folder's quality labels, holding out a third for evaluation."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(~in_fold(1, 3))
        .select("doc_id", F.col("quality").alias("label"))
    )
    return train_classifier(read_table(spark, folder, "documents"), labels)


def balanced_mixture(docs: DataFrame) -> DataFrame:
    """Build a mixture of half the corpus's words, with smoothed topic, language and source distributions."""
    strata_cols = vocabulary_topic(F.col("text"), TOPICS), "lang", "source"
    marginals = [Marginal(col, exponent=MIXING_EXPONENT) for col in strata_cols]
    return build_mixture(
        docs, marginals, word_count(F.col("text")), budget=MIXING_BUDGET
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the target model's context length."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find all occurrences of passages shared between documents, with at least 50 words and at most 20% edits.

    Each repeat references the earlier passage it was aligned with. That passage also gets a row, as its own source.
    """
    repeats = PassageFinder().find(read_table(spark, folder, "documents"))
    source_cols = "source_id", "source_start", "source_end"
    sources = (
        repeats.select(*source_cols)
        .distinct()
        .select(*source_cols, *source_cols, F.lit(0))
    )
    return repeats.union(sources).withColumn(
        "is_repeat", F.col("doc_id") != F.col("source_id")
    )


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write the pages to `output_path` as WARC with deduplicated payloads, then read back a payload inventory."""
    output_path = output_path or new_temp_path(spark)
    write_pages(read_table(spark, folder, "pages"), output_path)
    return payload_inventory(spark, output_path)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, and report the sample recall."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
    return neighbours.rows.withColumn("sample_recall", F.lit(neighbours.sample_recall))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark, BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, and compute a checksum of its text.

    Adding a shard moves the shard boundaries, so `grown_shard` cannot be predicted and is always null.
    """
    docs = read_table(spark, folder, "documents").withColumn(
        "text_crc32", F.expr("crc32(coalesce(text, ''))")
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag whether it was held out from training."""
    score = quality_classifier(spark, folder).score(F.col("text")).alias("score")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", in_fold(1, 3).alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability for the balanced mixture, and whether it was selected."""
    return balanced_mixture(read_table(spark, folder, "documents")).selectExpr(
        "row.doc_id",
        "row.source",
        "row.lang",
        "int(values[0]) AS topic",
        "n_tokens",
        "rate AS probability",
        "copies > 0 AS selected",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model and a unigram baseline.

    One seventh of the corpus is held out from training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
