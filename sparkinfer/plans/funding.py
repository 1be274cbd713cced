"""Grant-round association jobs: do award rates differ between groups a and b?

The input has one row per funder, year and discipline round with application
and award counts per group. Every job aggregates the rounds into 2x2 tables
for as many segments as asked (all rounds, per funder, per funder and year,
per discipline) in one pass, then tests them with closed-form expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkinfer.functions.stats import Z_975
from sparkinfer.operators import association
from sparkinfer.operators.discoveries import with_q_values
from sparkinfer.operators.relational import columns_matching, trim_fold
from sparkinfer.operators.stratified import common_odds_ratio
from sparkinfer.sources.releases import check_funding_rounds
from sparkinfer.sources.tables import checkpoint_shared, read_table

SUCCESSES = ("awards_a", "awards_b")
TRIALS = ("applications_a", "applications_b")


def _totals(rounds: DataFrame, by: list[str]) -> DataFrame:
    return association.outcome_totals(rounds, by, SUCCESSES, TRIALS)


def _complete(rounds: DataFrame) -> DataFrame:
    """Rounds that report all four group counts."""
    cond = F.lit(True)
    for c in (*SUCCESSES, *TRIALS):
        cond = cond & F.col(c).isNotNull()
    return rounds.filter(cond)


def funding_column_sums_from(rounds: DataFrame) -> DataFrame:
    """Sum of every application and award count column, under its own name."""
    cols = columns_matching(rounds, "applications", "awards")
    return rounds.agg(*[F.sum(c).alias(c) for c in cols])


def funding_totals_from(rounds: DataFrame) -> DataFrame:
    """Per funder, the four cells of the award table and the rounds used and skipped."""
    return _totals(rounds, ["funder"]).select(
        "funder", "n_rounds", "n_skipped", "yes_a", "no_a", "yes_b", "no_b"
    )


def funding_group_rates_from(rounds: DataFrame) -> DataFrame:
    """Per funder, the award rate of each group as a fraction."""
    return association.group_rates(_totals(rounds, ["funder"])).select("funder", "rate_a", "rate_b")


def funding_pooled_rate_from(rounds: DataFrame) -> DataFrame:
    """Per funder, all awards over all applications."""
    return association.pooled_rate(_totals(rounds, ["funder"])).select("funder", "pooled_rate")


def funding_contingency_table_from(rounds: DataFrame) -> DataFrame:
    """Per funder, the observed table as rows 'no' and 'yes' with one column per group."""
    return association.contingency_rows(_totals(rounds, ["funder"]), ["funder"])


def funding_expected_counts_from(rounds: DataFrame) -> DataFrame:
    """Per funder, the cell counts expected if award rate did not depend on group."""
    return association.expected_rows(_totals(rounds, ["funder"]), ["funder"])


def funding_chi_squared_from(rounds: DataFrame) -> DataFrame:
    """Per funder, the continuity-corrected chi-squared test of the award table."""
    return association.chi_squared(_totals(rounds, ["funder"])).select(
        "funder", "chi2", "dof", "p_value", "min_expected"
    )


def funding_odds_ratio_interval_from(rounds: DataFrame) -> DataFrame:
    """Per funder, the odds ratio between groups a and b with a 95% confidence interval."""
    return association.odds_ratio_interval(_totals(rounds, ["funder"])).select(
        "funder", "odds_ratio", "log_se", "lower", "upper"
    )


def funding_odds_ratio_from(rounds: DataFrame) -> DataFrame:
    """Per funder, each group's odds of an award and their ratio."""
    return association.odds_ratio(_totals(rounds, ["funder"])).select(
        "funder", "odds_a", "odds_b", "odds_ratio"
    )


def funding_chi_squared_scaled_from(rounds: DataFrame, factor: float = 10.0) -> DataFrame:
    """Per funder, the corrected test with every cell multiplied by ``factor``.

    The p-value falls as the table grows while the odds ratio stays put.
    """
    scaled = _totals(rounds, ["funder"]).select(
        "funder", *[(F.col(c) * F.lit(int(factor))).alias(c) for c in association.CELLS]
    )
    tested = association.odds_ratio(association.chi_squared(scaled))
    return tested.select("funder", "chi2", "dof", "p_value", "odds_ratio")


_TEST_COLUMNS = (
    "yes_a", "no_a", "yes_b", "no_b", "rate_a", "rate_b", "chi2", "p_value", "odds_ratio",
)


def funding_association_test_from(rounds: DataFrame) -> DataFrame:
    """One overall 2x2 test over all rounds, with rates and the pooled rate."""
    tested = association.association_test(_totals(rounds, []))
    return tested.select(
        "yes_a", "no_a", "yes_b", "no_b", "rate_a", "rate_b", "pooled_rate", "chi2", "p_value",
        "odds_ratio",
    )


def funding_association_by_discipline_from(rounds: DataFrame) -> DataFrame:
    """The 2x2 test per discipline, names folded for case and surrounding white space."""
    keyed = _complete(rounds).withColumn("discipline_key", trim_fold(F.col("discipline")))
    tested = association.association_test(_totals(keyed, ["discipline_key"]))
    return tested.select("discipline_key", *_TEST_COLUMNS)


def funding_association_by_funder_year_from(rounds: DataFrame) -> DataFrame:
    """The 2x2 test for every funder and year."""
    tested = association.association_test(_totals(_complete(rounds), ["funder", "year"]))
    return tested.select("funder", "year", *_TEST_COLUMNS)


def funding_adjusted_odds_ratio_from(rounds: DataFrame) -> DataFrame:
    """Per funder, the odds ratio of an award between groups a and b within the same discipline.

    If one group applies more often in disciplines with few awards, the plain ratio
    (``crude_odds_ratio``) shows a difference that no discipline has. ``beta`` is the log
    odds ratio of a logistic model with a term for each discipline, ``se`` its standard error,
    ``lower`` and ``upper`` the 95% interval; they are NULL where the counts fix no finite value.
    Only consistent rounds count.
    """
    counts = {"yes_a": "awards_a", "yes_b": "awards_b"}
    lost = {"no_a": ("applications_a", "awards_a"), "no_b": ("applications_b", "awards_b")}
    strata = checkpoint_shared(
        check_funding_rounds(rounds)
        .filter("valid")
        .groupBy("funder", "discipline_key")
        .agg(
            *[F.sum(c).alias(name) for name, c in counts.items()],
            *[F.sum(F.col(n) - F.col(c)).alias(name) for name, (n, c) in lost.items()],
        )
    )
    totals = strata.groupBy("funder").agg(
        F.count(F.lit(1)).alias("n_disciplines"), *[F.sum(c).alias(c) for c in association.CELLS]
    )
    half = F.lit(Z_975) * F.col("se")
    n_applications = F.col("yes_a") + F.col("no_a") + F.col("yes_b") + F.col("no_b")
    return association.odds_ratio(totals).join(common_odds_ratio(strata, "funder"), on="funder", how="left").select(
        "funder",
        n_applications.alias("n_applications"),
        "n_disciplines",
        F.col("odds_ratio").alias("crude_odds_ratio"),
        "beta",
        "se",
        F.exp("beta").alias("odds_ratio"),
        F.exp(F.col("beta") - half).alias("lower"),
        F.exp(F.col("beta") + half).alias("upper"),
    )


def funding_gap_decomposition_from(rounds: DataFrame) -> DataFrame:
    """Per funder, how much of the gap in award rate comes from the choice of disciplines.

    ``gap`` is group a's award rate minus group b's. ``choice_part`` is what a gains by applying more in
    disciplines where awards are frequent, ``rate_part`` what it gains within disciplines; they add up to the
    gap. Where only one group applied, the other's rate is taken to be the same. Only consistent
    rounds count, and funders with applications from both groups.

    Both parts are weighted sums of per-discipline rates, so one aggregate over the disciplines
    gives them without joining the funder's totals back.
    """
    strata = _totals(check_funding_rounds(rounds).filter("valid"), ["funder", "discipline_key"])
    n_a, n_b = F.col("yes_a") + F.col("no_a"), F.col("yes_b") + F.col("no_b")
    rated = association.group_rates(strata).filter(n_a + n_b > 0)
    rate_a, rate_b = F.coalesce("rate_a", "rate_b"), F.coalesce("rate_b", "rate_a")
    middle, half_gap = (rate_a + rate_b) / 2, (rate_a - rate_b) / 2
    funders = rated.groupBy("funder").agg(
        F.count(F.lit(1)).alias("n_disciplines"),
        *[F.sum(c).alias(c) for c in association.CELLS],
        *[F.sum(n * middle).alias(f"_middle_{g}") for g, n in (("a", n_a), ("b", n_b))],
        *[F.sum(n * half_gap).alias(f"_half_{g}") for g, n in (("a", n_a), ("b", n_b))],
    )
    return funders.filter((n_a > 0) & (n_b > 0)).select(
        "funder",
        "n_disciplines",
        (F.col("yes_a") / n_a - F.col("yes_b") / n_b).alias("gap"),
        (F.col("_middle_a") / n_a - F.col("_middle_b") / n_b).alias("choice_part"),
        (F.col("_half_a") / n_a + F.col("_half_b") / n_b).alias("rate_part"),
    )


def funding_gap_discoveries_from(rounds: DataFrame, *, rate: float = 0.05) -> DataFrame:
    """The award test of every funder, year and discipline, with the gaps that hold up among all.

    With thousands of tests, many have a small p-value by chance. ``discovery`` marks tests with a
    ``q_value`` of at most ``rate``, the share of false ones to expect among the marked. Tables that can't be
    tested, because a margin is empty, are left out. Only consistent rounds count.
    """
    keys = ["funder", "year", "discipline_key"]
    totals = _totals(check_funding_rounds(rounds).filter("valid"), keys)
    tested = association.odds_ratio(association.chi_squared(totals)).select(*keys, "chi2", "p_value", "odds_ratio")
    judged = with_q_values(checkpoint_shared(tested), "p_value")
    return judged.select(
        *keys, "chi2", "p_value", "q_value", (F.col("q_value") <= F.lit(rate)).alias("discovery"), "odds_ratio"
    )


def _rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "funding_rounds")


def funding_column_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_column_sums_from(_rounds(spark, data_dir))


def funding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_totals_from(_rounds(spark, data_dir))


def funding_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_group_rates_from(_rounds(spark, data_dir))


def funding_pooled_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_pooled_rate_from(_rounds(spark, data_dir))


def funding_contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_contingency_table_from(_rounds(spark, data_dir))


def funding_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_expected_counts_from(_rounds(spark, data_dir))


def funding_chi_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_chi_squared_from(_rounds(spark, data_dir))


def funding_odds_ratio_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per funder, how precisely its grant counts fix the odds ratio."""
    return funding_odds_ratio_interval_from(_rounds(spark, data_dir))


def funding_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_odds_ratio_from(_rounds(spark, data_dir))


def funding_chi_squared_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_chi_squared_scaled_from(_rounds(spark, data_dir))


def funding_association_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_association_test_from(_rounds(spark, data_dir))


def funding_association_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_association_by_discipline_from(_rounds(spark, data_dir))


def funding_association_by_funder_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_association_by_funder_year_from(_rounds(spark, data_dir))


def funding_adjusted_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_adjusted_odds_ratio_from(_rounds(spark, data_dir))


def funding_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_gap_decomposition_from(_rounds(spark, data_dir))


def funding_gap_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return funding_gap_discoveries_from(_rounds(spark, data_dir))
