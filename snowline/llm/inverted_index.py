"""A persistent positional inverted index for exact phrase and proximity search."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowline.llm.expressions import lower_ascii, find_all_matches
from snowline.runtime import broadcast_if_small, materialize, force_shuffle_join

# Matches runs of ASCII letters, digits and any non-ASCII characters.
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSTINGS = "doc_no long, doc_id long, position int, term string"
# Size the dictionary page to fit a row group's whole vocabulary, so each term encodes to two or three bytes.
_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 16 * 2**20,
    "parquet.block.size": 32 * 2**20,
}


def extract_raw_terms(text: Column) -> Column:
    """Tokenize `text` into terms without lowercasing them."""
    return find_all_matches(text, _TERM)


@dataclass(frozen=True)
class InvertedIndex:
    """An index with one posting (doc_no, doc_id, position, term) per word. Each indexed row has a unique `doc_no`.

    Postings are partitioned by document, so writing them needs no shuffle and frequent terms cause no partition skew.
    A text without words has a single posting with null position and term.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "InvertedIndex":
        """Index `docs` and write the postings to a new folder, which can be reused across searches."""
        numbered_docs = docs.select(
            F.monotonically_increasing_id().alias("doc_no"),
            F.col("doc_id").cast("long"),
            "text",
        )
        postings = numbered_docs.select(
            "doc_no",
            "doc_id",
            F.posexplode_outer(extract_raw_terms("text")).alias("position", "term"),
        )
        postings.withColumn("term", lower_ascii(F.col("term"))).write.options(
            **_PARQUET_OPTIONS
        ).parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "InvertedIndex":
        return cls(spark.read.schema(_POSTINGS).parquet(folder))

    def documents(self) -> DataFrame:
        """Return (doc_no, doc_id, n_words) for every indexed row."""
        return self.postings.groupBy("doc_no", "doc_id").agg(
            F.count("position").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return every match of `phrases` (phrase_id, terms) as (phrase_id, doc_no, doc_id, first, last, exact).

        A posting's position minus its term's offset in the phrase gives a candidate start position. Candidates from
        the rarest term are intersected with those from the second rarest. The few that remain are checked against all
        terms, using only the postings of the candidate documents.

        Each term may be up to `slop` words from its expected position relative to the rarest term. `first` and `last`
        are the positions of the outermost words of a match, and `exact` is true if no term is displaced.
        """
        terms = self._by_rarity(phrases)
        rarest = terms.filter("rarity = 1").select("phrase_id", "term", "offset")
        candidates = self.postings.join(broadcast_if_small(rarest), "term").selectExpr(
            "phrase_id", "doc_no", "position - offset AS start"
        )
        second_rarest = terms.filter("rarity = least(2, length)")
        candidates = materialize(
            _intersect_postings(candidates, second_rarest, self.postings, slop)
            .select(*candidates.columns)
            .distinct()
        )

        candidate_postings = self.postings.join(
            broadcast_if_small(candidates.select("doc_no").distinct()),
            "doc_no",
            "left_semi",
        )
        grouped_hits = _intersect_postings(
            candidates, terms, candidate_postings, slop
        ).groupBy(*candidates.columns, "doc_id", "length")
        matches = grouped_hits.agg(
            F.expr(
                "size(collect_set(offset)) = length AS whole"
                if slop
                else "count(*) = length AS whole"
            ),
            F.expr("count_if(position = start + offset) = length AS exact"),
            F.min("position").alias("lowest"),
            F.max("position").alias("highest"),
        )
        return matches.filter("whole").selectExpr(
            "phrase_id",
            "doc_no",
            "doc_id",
            "IF(exact, start, lowest) AS first",
            "IF(exact, start + length - 1, highest) AS last",
            "exact",
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return (phrase_id, length, offset, term, rarity), where rarity 1 is the phrase's least frequent term."""
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        frequencies = (
            _postings_for_terms(self.postings, terms)
            .groupBy("term")
            .agg(F.count("*").alias("frequency"))
        )
        rarity_sql = "row_number() OVER (PARTITION BY phrase_id ORDER BY frequency NULLS FIRST, offset) AS rarity"
        terms_with_frequency = terms.join(
            broadcast_if_small(frequencies), "term", "left"
        )
        return materialize(terms_with_frequency.selectExpr(*terms.columns, rarity_sql))


def _postings_for_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join each candidate phrase start to the postings of its `terms` within `slop` of their expected positions."""
    expected_terms = candidates.join(broadcast_if_small(terms), "phrase_id")
    position_sql = (
        f"explode(sequence(start + offset - {slop:d}, start + offset + {slop:d}))"
        if slop
        else "start + offset"
    )
    probes = expected_terms.withColumn("position", F.expr(position_sql))
    return probes.join(
        force_shuffle_join(_postings_for_terms(postings, terms)),
        ["doc_no", "position", "term"],
    )
