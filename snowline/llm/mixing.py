"""Sample a corpus to match target token shares across several attributes at once."""

import warnings
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.llm.expressions import find_all_matches, uniform
from snowline.runtime import (
    broadcast_if_small,
    broadcast_within_limit,
    row_size_expr,
    scratch_tables,
)

# Without a cap, the scaling factor diverges for values whose target is unreachable.
_MAX_SCALING_FACTOR = 1e9


@dataclass(frozen=True)
class Marginal:
    """The target token distribution over `value`, a corpus column or expression.

    `shares` maps values to weights, which need not sum to 1. Unlisted values get no tokens, and values missing from
    the corpus are ignored. Without `shares`, each value is weighted by its token count raised to `exponent`: 1 keeps
    the natural distribution and 0 makes it uniform. Values are compared as strings, and null is its own category.
    """

    value: Column | str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        if any(share < 0 for share in self.shares.values()):
            raise ValueError("Shares cannot be negative")
        non_null_shares = {
            str(name): float(share)
            for name, share in self.shares.items()
            if name is not None
        }
        share_map = F.map_from_arrays(
            F.lit(list(non_null_shares)).cast("array<string>"),
            F.lit(list(non_null_shares.values())),
        )
        share = F.when(value.isNull(), float(self.shares.get(None, 0))).otherwise(
            F.try_element_at(share_map, value)
        )
        return F.coalesce(share, F.lit(0.0))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, for corpora without token counts."""
    return F.size(find_all_matches(text, r"\S+"))


def vocabulary_topic(text: Column, num_topics: int) -> Column:
    """Assign a text to one of `num_topics` buckets by the MinHash of its words of 8 or more characters.

    Intended for corpora without topic labels. The more long words two texts share, the more likely they are to get
    the same bucket. Texts with no long words get bucket 0.
    """
    min_hash = F.array_min(
        F.transform(
            find_all_matches(text, r"(?<!\S)\S{8,}"), lambda word: F.xxhash64(word)
        )
    )
    return F.coalesce(F.pmod(min_hash, F.lit(num_topics)), F.lit(0)).cast("int")


def calibrate_sampling_rates(
    docs: DataFrame,
    marginals: list[Marginal],
    tokens: Column,
    budget: float = 0.5,
    max_epochs: float = 1.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Return (value_0, value_1, ..., tokens, rate) for each cell (combination of values) that has tokens.

    Iterative proportional fitting rescales the rates to match each marginal in turn, until a sweep reallocates at
    most a `tolerance` fraction of the target token count, which is `budget` times the corpus total. Rates are capped
    at `max_epochs`. If the cap or a missing cell makes the targets infeasible, later marginals are matched more
    closely than earlier ones. Warns if the fit does not converge within `max_sweeps`.
    """
    value_cols = [f"value_{i}" for i in range(len(marginals))]
    with scratch_tables(docs.sparkSession) as store:
        totals = (
            _project_marginal_values(docs, marginals, tokens)
            .groupBy(*value_cols)
            .agg(F.sum("tokens").alias("tokens"))
        )
        cells = store(totals.filter("tokens > 0"))
        corpus_tokens, cell_bytes = cells.selectExpr(
            "sum(tokens)", f"sum({row_size_expr(cells)})"
        ).first()
        target_tokens = budget * (corpus_tokens or 0)

        def join_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            """Join a lookup table with one row per marginal value, using the size of `cells` as its upper bound."""
            join_key = lookup_df.columns[0]
            right_df = broadcast_within_limit(
                lookup_df.withColumnRenamed(join_key, "value"), cell_bytes or 0
            )
            return df.join(right_df, F.col(join_key).eqNullSafe(F.col("value"))).drop(
                "value"
            )

        fitted = cells.withColumns(
            {"factor": F.lit(float(budget)), "moved": F.lit(0.0)}
        )
        for value_col, marginal in zip(value_cols, marginals):
            fitted = join_lookup(
                fitted,
                _compute_token_targets(cells, value_col, marginal, target_tokens),
            )
        fitted = store(fitted)
        for _ in range(max_sweeps):
            fitted = store(
                _run_raking_sweep(fitted, value_cols, max_epochs, join_lookup)
            )
            if (
                fitted.agg(F.sum("moved")).first()[0] or 0
            ) <= tolerance * target_tokens:
                break
        else:
            warnings.warn(
                f"The sampling rates still moved after {max_sweeps} sweeps",
                stacklevel=2,
            )
        return broadcast_if_small(
            fitted.select(*value_cols, "tokens", _capped_rate(max_epochs).alias("rate"))
        )


def build_mixture(
    docs: DataFrame,
    marginals: list[Marginal],
    tokens: Column,
    seed: int = 0,
    **fit_kwargs: float,
) -> DataFrame:
    """Return (row, values, n_tokens, rate, copies) for each input row, with its sampling rate and sampled copy count.

    `row` holds all columns of `docs`, and `values` holds the row's value for each marginal. A rate of 2.3 gives two
    copies, plus a third with probability 0.3. Sampling hashes the seed, id and text, so it is deterministic and
    duplicate rows get the same result. Rows with a null or non-positive token count have rate 0. Texts are scanned
    twice, but are shuffled only if the rate table is too large to broadcast.
    """
    rates = (
        calibrate_sampling_rates(docs, marginals, tokens, **fit_kwargs)
        .drop("tokens")
        .alias("rates")
    )
    profiles = _project_marginal_values(docs, marginals, tokens).alias("profiles")
    value_cols = rates.columns[:-1]
    profile_values = [F.col(f"profiles.{value_col}") for value_col in value_cols]
    join_condition = [
        value.eqNullSafe(F.col(f"rates.{value_col}"))
        for value, value_col in zip(profile_values, value_cols)
    ]
    rate = F.when(F.col("tokens") > 0, F.col("rate")).otherwise(0.0)
    return profiles.join(rates, join_condition, "left").select(
        "row",
        F.array(*profile_values).alias("values"),
        F.col("tokens").alias("n_tokens"),
        rate.alias("rate"),
        F.floor(rate + uniform(F.lit(seed), "row.doc_id", "row.text"))
        .cast("int")
        .alias("copies"),
    )


def expand_sampled_rows(mixture: DataFrame) -> DataFrame:
    """Explode the output of `build_mixture` into the original rows, each repeated `copies` times."""
    return mixture.select(F.inline(F.array_repeat("row", "copies")))


def _project_marginal_values(
    docs: DataFrame, marginals: list[Marginal], tokens: Column
) -> DataFrame:
    values = (
        F.col(m.value) if isinstance(m.value, str) else m.value for m in marginals
    )
    return docs.select(
        F.struct("*").alias("row"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("tokens"),
        *(value.cast("string").alias(f"value_{i}") for i, value in enumerate(values)),
    )


def _compute_token_targets(
    cells: DataFrame, value_col: str, marginal: Marginal, target_tokens: float
) -> DataFrame:
    weights = cells.groupBy(value_col).agg(
        marginal.weight(F.col(value_col), F.sum("tokens")).alias("weight")
    )
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select(
        value_col,
        (F.col("weight") * (target_tokens / total if total else 0.0)).alias(
            f"{value_col}_target"
        ),
    )


def _capped_rate(max_epochs: float) -> Column:
    return F.least("factor", F.lit(float(max_epochs)))


def _run_raking_sweep(
    cells: DataFrame,
    value_cols: list[str],
    max_epochs: float,
    join_lookup: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run one raking pass over all marginals. `moved` is the absolute change in each cell's expected token count."""
    expected_tokens = F.col("tokens") * _capped_rate(max_epochs)
    cells = cells.withColumn("before", expected_tokens)
    for value_col in value_cols:
        correction = F.coalesce(
            F.try_divide(F.max(f"{value_col}_target"), F.sum(expected_tokens)),
            F.lit(1.0),
        )
        cells = join_lookup(
            cells, cells.groupBy(value_col).agg(correction.alias("correction"))
        )
        cells = cells.withColumn(
            "factor", F.expr(f"least(factor * correction, {_MAX_SCALING_FACTOR}D)")
        ).drop("correction")
    return cells.withColumn("moved", F.abs(expected_tokens - F.col("before"))).drop(
        "before"
    )
