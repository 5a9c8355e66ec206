"""Poisson frequency of severe episodes per county, and how it is distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.columns import prob_at_least_one, round_half_even, state_of
from hazardlens.operators.ranking import value_counts_below
from hazardlens.operators.stats import chi_square_p_value, ks_two_sample


def county_frequency(panel: DataFrame) -> DataFrame:
    """Per county over the dense panel: the Poisson rate (mean episodes a year),
    sample variance and deviation (NULL with one year), years, total episodes,
    year span, and the chance of at least one episode, from the rounded rate."""
    stats = panel.groupBy("county_fips").agg(
        round_half_even(F.avg("event_count")).alias("lambda_hat"),
        round_half_even(F.var_samp("event_count")).alias("variance"),
        round_half_even(F.stddev_samp("event_count")).alias("std_dev"),
        F.count(F.lit(1)).alias("years_observed"),
        F.sum("event_count").cast("long").alias("total_events"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return stats.withColumn("prob_at_least_one_event", prob_at_least_one("lambda_hat"))


def top_frequency_counties(freq: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` counties with the highest rate in each state (ties: more episodes,
    then the smaller key). Windows are per state, a bounded number of counties."""
    w = Window.partitionBy("state_fips").orderBy(
        F.col("lambda_hat").desc(), F.col("total_events").desc(), F.col("county_fips").asc())
    return (
        freq.select(state_of("county_fips").alias("state_fips"), "county_fips", "lambda_hat", "total_events")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state_fips", "rank", "county_fips", "lambda_hat", "total_events")
    )


def county_frequency_rank(freq: DataFrame) -> DataFrame:
    """National rank (1 = highest rate, ties share the smallest rank) and percentile
    (share of other counties with a smaller rate) of each county's rate.

    Counts of smaller and greater rates come from range-bucketed running sums, not
    from one global window.
    """
    counts = value_counts_below(freq, "lambda_hat")
    ranked = counts.select(
        "lambda_hat",
        (F.col("total") - F.col("below") - F.col("n") + 1).cast("int").alias("rank"),
        F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1)).otherwise(F.lit(0.0))
        .alias("percentile"),
    )
    return freq.select("county_fips", "lambda_hat").join(ranked, "lambda_hat").select(
        "county_fips", "lambda_hat", "rank", "percentile")


def gini(df: DataFrame, value: str, by=()) -> DataFrame:
    """Gini coefficient of ``value`` per group: with values ascending and i from 1,
    2*sum(i*x)/(n*sum(x)) - (n+1)/n; NULL when the sum is 0.

    Each group is ordered in its own window partition, so groups must be of
    bounded size (counties of a state, clusters of a layout).
    """
    by = [by] if isinstance(by, str) else list(by)
    part = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    i = F.row_number().over(part.orderBy(value))
    ranked = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("x"), i.alias("i"))
    agg = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("i") * F.col("x")).alias("six"))
    g = F.when(F.col("sx") != 0,
               2 * F.col("six") / (F.col("n") * F.col("sx")) - (F.col("n") + 1) / F.col("n"))
    return agg.select(*by, F.col("n").alias("counties"), g.alias("gini"))


def lorenz_curve(df: DataFrame, value: str, by=()) -> DataFrame:
    """Lorenz points per group whose total is above 0: position i, i/n and the share
    of the total held by the i smallest values. Ties take distinct positions."""
    by = [by] if isinstance(by, str) else list(by)
    part = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    ordered = part.orderBy(value)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pts = df.where(F.col(value).isNotNull()).select(
        *by,
        F.row_number().over(ordered).alias("position"),
        F.sum(value).over(running).alias("cum"),
        F.count(F.lit(1)).over(part).alias("n"),
        F.sum(value).over(part).alias("total"),
    )
    return pts.where(F.col("total") > 0).select(
        *by, "position",
        (F.col("position") / F.col("n")).alias("population_share"),
        (F.col("cum") / F.col("total")).alias("value_share"),
    )


def state_frequency_gini(freq: DataFrame) -> DataFrame:
    return gini(freq.withColumn("state_fips", state_of("county_fips")), "lambda_hat", "state_fips")


def state_frequency_lorenz(freq: DataFrame) -> DataFrame:
    return lorenz_curve(freq.withColumn("state_fips", state_of("county_fips")), "lambda_hat", "state_fips")


def frequency_shift_test(panel: DataFrame, split_year: int = 2012) -> DataFrame:
    """Kolmogorov-Smirnov test of county rates before ``split_year`` against rates
    from it on: per county the mean episodes a year in each period."""
    rates = panel.groupBy("county_fips").agg(
        F.avg(F.when(F.col("year") < split_year, F.col("event_count"))).alias("rate_a"),
        F.avg(F.when(F.col("year") >= split_year, F.col("event_count"))).alias("rate_b"),
    )
    a = rates.select(F.col("rate_a").alias("value")).where(F.col("value").isNotNull())
    b = rates.select(F.col("rate_b").alias("value")).where(F.col("value").isNotNull())
    return ks_two_sample(a, b, "value")


def poisson_dispersion_test(panel: DataFrame) -> DataFrame:
    """Whether each county's yearly counts vary no more than a Poisson rate allows.

    The dispersion, sum((x - m)^2) / m over the n years, is about chi-square with n - 1
    degrees of freedom; it is worked out from whole-number sums. ``p_value`` is NULL
    with a single year.
    """
    x, n, total = F.col("event_count").cast("long"), F.count(F.lit(1)), F.sum("event_count")
    tests = panel.groupBy("county_fips").agg(
        F.avg("event_count").alias("mean_count"),
        F.try_divide(n * F.sum(x * x) - total * total, total).cast("double").alias("dispersion"),
        (n - 1).cast("int").alias("degrees"))
    return tests.withColumn("p_value", F.when(F.col("degrees") > 0, chi_square_p_value("dispersion", "degrees")))


def _equal_rate_p_value(n: Column, k: Column, p: Column) -> Column:
    """Two-sided exact p-value of ``k`` successes in ``n`` trials with chance ``p``:
    twice the smaller tail, capped at 1.

    The binomial probabilities are walked from 0 to n in log space inside one
    ``aggregate`` (log P(i+1) = log P(i) + log((n-i)/(i+1)) + log(p/(1-p))), so
    nothing leaves the JVM and large counts do not underflow the start term.
    """
    logit = F.log(p) - F.log1p(-p)
    start = F.struct((n * F.log1p(-p)).alias("lp"), F.lit(0.0).alias("lo"), F.lit(0.0).alias("hi"))

    def step(acc, i):
        pmf = F.exp(acc["lp"])
        nxt = F.when(i < n, acc["lp"] + F.log(n - i) - F.log(i + 1) + logit).otherwise(acc["lp"])
        return F.struct(
            nxt.alias("lp"),
            (acc["lo"] + F.when(i <= k, pmf).otherwise(0.0)).alias("lo"),
            (acc["hi"] + F.when(i >= k, pmf).otherwise(0.0)).alias("hi"),
        )

    tails = F.aggregate(F.sequence(F.lit(0).cast("long"), n), start, step)
    return F.least(F.lit(1.0), 2 * F.least(tails["lo"], tails["hi"]))


def county_rate_trend(panel: DataFrame, split_year: int = 2012, alpha: float = 0.05) -> DataFrame:
    """Change of each county's severe-episode rate between the years before
    ``split_year`` and the years from it on.

    Episodes in the two periods are Poisson with rates r1, r2 over t1 and t2
    panel years. Given the total n, the later count is Binomial(n, t2/(t1+t2))
    when r1 = r2, which gives an exact test of equal rates. ``trend`` is
    'rising' or 'falling' when the p-value is below ``alpha``, else 'steady'.
    ``rate_ratio`` (later over earlier rate) is NULL without earlier episodes;
    the p-value is NULL when one period has no years.
    """
    early = F.col("year") < split_year
    per = panel.groupBy("county_fips").agg(
        F.sum(F.when(early, 1).otherwise(0)).cast("int").alias("early_years"),
        F.sum(F.when(early, 0).otherwise(1)).cast("int").alias("late_years"),
        F.sum(F.when(early, F.col("event_count")).otherwise(0)).cast("long").alias("early_episodes"),
        F.sum(F.when(early, 0).otherwise(F.col("event_count"))).cast("long").alias("late_episodes"),
    )
    t1, t2 = F.col("early_years"), F.col("late_years")
    k1, k2 = F.col("early_episodes"), F.col("late_episodes")
    early_rate = F.when(t1 > 0, k1 / t1)
    late_rate = F.when(t2 > 0, k2 / t2)
    p_value = F.when((t1 > 0) & (t2 > 0), _equal_rate_p_value(k1 + k2, k2, t2 / (t1 + t2)))
    out = per.select(
        "county_fips", "early_years", "late_years", "early_episodes", "late_episodes",
        early_rate.alias("early_rate"), late_rate.alias("late_rate"),
        F.when(k1 > 0, late_rate / early_rate).alias("rate_ratio"),
        p_value.alias("p_value"),
    )
    significant = F.col("p_value") < alpha
    trend = (F.when(significant & (F.col("late_rate") > F.col("early_rate")), F.lit("rising"))
             .when(significant & (F.col("late_rate") < F.col("early_rate")), F.lit("falling"))
             .otherwise(F.lit("steady")))
    return out.withColumn("trend", trend)
