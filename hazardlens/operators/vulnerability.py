"""Census vulnerability: county rows, donor means, imputation and casualty intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.columns import county_from_geo_id, state_of
from hazardlens.sources.storage import primary_key_violations

CENSUS_COLUMNS = ["county_fips", "GEO_ID", "GEO_LEVEL", "WATER_TRACT", "POPUNI", "PRED12_PE", "PRED3_PE"]


def census_counties(census: DataFrame) -> DataFrame:
    """County-level census rows (GEO_LEVEL exactly 'County') keyed by the last five
    characters of GEO_ID."""
    return (
        census.where(F.col("GEO_LEVEL") == "County")
        .withColumn("county_fips", county_from_geo_id("GEO_ID"))
        .select(*CENSUS_COLUMNS)
    )


def county_key_violations(counties: DataFrame) -> DataFrame:
    """County keys of the census table that are NULL or repeated."""
    return primary_key_violations(counties, "county_fips")


def vulnerability_means(counties: DataFrame) -> DataFrame:
    """Unweighted, NULL-skipping means of the two vulnerability percentages per state,
    plus one national row with a NULL state, and the rows behind each."""
    return (
        counties.withColumn("state_fips", state_of("county_fips"))
        .rollup("state_fips")
        .agg(F.avg("PRED12_PE").alias("pred12_mean"), F.avg("PRED3_PE").alias("pred3_mean"),
             F.count(F.lit(1)).alias("counties"), F.grouping("state_fips").alias("_national"))
    )


def impute_vulnerability(panel: DataFrame, counties: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Attach population and vulnerability to each panel row.

    A missing percentage takes its state's mean when the state has any census
    county row (even when that mean is NULL), otherwise the national mean. The
    two national means are attached as literals; state means and the census join by
    key.
    """
    if means is None:
        means = vulnerability_means(counties)
    states = means.where(F.col("_national") == 0).select(
        "state_fips", "pred12_mean", "pred3_mean", F.lit(True).alias("_state_seen"))
    # The national means are two numbers; they are attached as literals.
    national = means.where(F.col("_national") == 1).select("pred12_mean", "pred3_mean").first()
    nat12 = national["pred12_mean"] if national else None
    nat3 = national["pred3_mean"] if national else None
    census = counties.select("county_fips", "POPUNI", "PRED12_PE", "PRED3_PE")

    def filled(value: str, state_mean: str, national_mean) -> F.Column:
        return F.when(F.col(value).isNotNull(), F.col(value)).when(
            F.col("_state_seen"), F.col(state_mean)).otherwise(F.lit(national_mean).cast("double"))

    return (
        panel.select("county_fips", "year", *[c for c in panel.columns if c not in ("county_fips", "year")])
        .withColumn("state_fips", state_of("county_fips"))
        .join(census, "county_fips", "left")
        .join(states, "state_fips", "left")
        .withColumn("PRED12_PE_imputed", filled("PRED12_PE", "pred12_mean", nat12))
        .withColumn("PRED3_PE_imputed", filled("PRED3_PE", "pred3_mean", nat3))
        .drop("_state_seen", "pred12_mean", "pred3_mean")
    )


IMPUTATION_COLUMNS = ["county_fips", "year", "state_fips", "POPUNI", "PRED12_PE", "PRED3_PE",
                      "PRED12_PE_imputed", "PRED3_PE_imputed"]


def casualty_intensity(imputed: DataFrame) -> DataFrame:
    """Casualties per 1,000 residents, scaled up by the vulnerable share.

    casualties = the four panel casualty totals; casualty_rate is NULL for a zero
    population; intensity = casualty_rate * (1 + vulnerability_rate / 100). Rows
    without a population are left out. Note that this 'loss' is weighted
    casualties per 1,000 people, not money.
    """
    casualties = (F.col("total_deaths_direct") + F.col("total_deaths_indirect")
                  + F.col("total_injuries_direct") + F.col("total_injuries_indirect"))
    vuln = F.col("PRED12_PE_imputed") + F.col("PRED3_PE_imputed")
    rate = F.try_divide(casualties.cast("double"), F.col("POPUNI").cast("double")) * 1000.0
    rate = F.when(F.col("POPUNI") != 0, rate)
    return (
        imputed.where(F.col("POPUNI").isNotNull())
        .select("county_fips", "year", casualties.cast("long").alias("casualties"),
                rate.alias("casualty_rate"), vuln.alias("vulnerability_rate"))
        .withColumn("intensity", F.col("casualty_rate") * (1 + F.col("vulnerability_rate") / 100.0))
    )


def severity_sample(intensity: DataFrame) -> DataFrame:
    """County-years with an intensity above 0: the sample of the severity fit."""
    positive = (F.col("intensity") > 0) & ~F.isnan("intensity")
    return intensity.where(positive).select("county_fips", "year", "intensity")
