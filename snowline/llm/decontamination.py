"""Find and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowline import storage
from snowline.llm.expressions import lower_ascii
from snowline.llm.inverted_index import InvertedIndex, extract_raw_terms
from snowline.runtime import broadcast_if_small, materialize, get_shared_folder


def find_benchmark_matches(
    index: InvertedIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return (item_id, doc_no, doc_id, first, last, exact) for every occurrence of a benchmark word n-gram.

    `benchmark` has columns (item_id, text). Items shorter than `ngram_size` are searched as a single phrase, and items
    without words are skipped. N-grams are deduplicated across items, so each is searched once. `slop` allows
    proximity matches, as in `InvertedIndex.search`.
    """
    items = benchmark.select(
        "item_id", extract_raw_terms(lower_ascii(F.col("text"))).alias("words")
    ).filter("size(words) > 0")
    starts_sql = f"sequence(1, greatest(size(words) - {ngram_size:d} + 1, 1))"
    ngrams = items.selectExpr(
        "item_id",
        f"explode(transform({starts_sql}, start -> array_join(slice(words, start, {ngram_size:d}), ' '))) AS phrase",
    ).distinct()
    phrases = materialize(
        ngrams.select("phrase")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrase_items = ngrams.join(broadcast_if_small(phrases), "phrase").select(
        "phrase_id", "item_id"
    )
    matches = index.search(
        phrases.select("phrase_id", F.split("phrase", " ").alias("terms")), slop
    )
    return matches.join(broadcast_if_small(phrase_items), "phrase_id").select(
        "item_id", "doc_no", "doc_id", "first", "last", "exact"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, items) for every input row.

    `n_hit` counts the words covered by any match, and `items` lists the sorted, distinct ids of the matched items.
    Items with a null id count towards `n_hit` but are not listed. Each row is evaluated on its own text, so document
    ids may be null or duplicated. Null text has zero words.
    """
    with storage.work_folder(
        docs.sparkSession, get_shared_folder(docs.sparkSession)
    ) as folder:
        index = InvertedIndex.build(docs, f"{folder}/postings")
        matches = materialize(
            find_benchmark_matches(index, benchmark, ngram_size, slop)
        )
        prev_max_end_sql = "max(last) OVER (PARTITION BY doc_no ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        hit_counts = (
            matches.groupBy("doc_no", "first")
            .agg(F.max("last").alias("last"))
            .selectExpr(
                "doc_no",
                f"greatest(last - greatest(first - 1, {prev_max_end_sql}), 0) AS new_words",
            )
            .groupBy("doc_no")
            .agg(F.sum("new_words").alias("n_hit"))
        )
        matched_items = matches.groupBy("doc_no").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )
        report = index.documents().join(
            hit_counts.join(matched_items, "doc_no"), "doc_no", "left"
        )
        return materialize(
            report.selectExpr(
                "doc_id",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(items, array()) AS items",
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return the documents with no benchmark match, unchanged.

    Rows with duplicate or null ids are filtered on their own text.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("doc_id")
    )
    with storage.work_folder(
        docs.sparkSession, get_shared_folder(docs.sparkSession)
    ) as folder:
        matches = find_benchmark_matches(
            InvertedIndex.build(keyed_docs, f"{folder}/postings"),
            benchmark,
            ngram_size,
            slop,
        )
        contaminated_keys = broadcast_if_small(matches.select("doc_id").distinct())
    return keyed_docs.join(contaminated_keys, "doc_id", "left_anti").select("row.*")
