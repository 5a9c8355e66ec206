"""Map layers: county boundaries joined to frequency, loss and severity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.geometry import WEB_MERCATOR, centroid, mercator_to_lonlat, to_wkt, with_srid

MAP_METRICS = ["poisson_frequency", "prob_at_least_one_event", "compound_risk",
               "risk_95th_percentile", "risk_99th_percentile", "risk_std_dev"]
AVERAGE_NAMES = ["avg_frequency", "avg_prob", "avg_risk", "avg_var95", "avg_var99", "avg_std"]


def boundary_wkt(boundaries: DataFrame) -> DataFrame:
    """County boundaries as WKT text with their reference system."""
    return boundaries.select("county_fips", to_wkt("geometry").alias("geometry_wkt"),
                             F.col("geometry.srid").alias("srid"))


def county_risk_layer(boundaries: DataFrame, freq: DataFrame) -> DataFrame:
    """Every county boundary with its frequency metrics (0 without a frequency
    row), its WKT and its geometry labelled Web Mercator."""
    f = freq.select("county_fips", F.col("lambda_hat").alias("lambda_hat_rounded"),
                    "prob_at_least_one_event", "total_events", "years_observed")
    return (
        boundaries.select("county_fips", "geometry").join(f, "county_fips", "left")
        .select(
            "county_fips",
            F.coalesce("lambda_hat_rounded", F.lit(0.0)).alias("lambda_hat_rounded"),
            F.coalesce("prob_at_least_one_event", F.lit(0.0)).alias("prob_at_least_one_event"),
            F.coalesce("total_events", F.lit(0)).cast("long").alias("total_events"),
            F.coalesce("years_observed", F.lit(0)).cast("long").alias("years_observed"),
            to_wkt("geometry").alias("geometry_wkt"),
            with_srid("geometry", WEB_MERCATOR).alias("geometry"),
        )
    )


def lonlat_layer(layer: DataFrame) -> DataFrame:
    """The risk layer with every vertex moved to longitude and latitude."""
    return layer.select("county_fips", "lambda_hat_rounded", "prob_at_least_one_event", "total_events",
                        "years_observed", mercator_to_lonlat("geometry").alias("geometry"))


def county_centroids(lonlat: DataFrame) -> DataFrame:
    """Area-weighted centre of each county's boundary, in degrees."""
    c = centroid("geometry")
    return (
        lonlat.where(F.col("geometry").isNotNull())
        .select("county_fips", c.alias("c"))
        .select("county_fips", F.col("c.x").alias("longitude"), F.col("c.y").alias("latitude"))
    )


def valid_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.where(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180))


def exclude_key_prefixes(df: DataFrame, key: str = "county_fips", prefixes=("02", "15")) -> DataFrame:
    """Drop counties whose key starts with any prefix (Alaska and Hawaii by default)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col(key).startswith(p)
    return df.where(~cond)


def county_geo_risk(centroids: DataFrame, annual_loss: DataFrame, lonlat: DataFrame) -> DataFrame:
    """Mainland counties with a centre and a loss row: the points for depot siting."""
    joined = (
        centroids.join(annual_loss.select("county_fips", "expected_annual_loss", "var_95"), "county_fips")
        .join(lonlat.where(F.col("geometry").isNotNull())
              .select("county_fips", F.col("lambda_hat_rounded").alias("lambda_hat")), "county_fips")
    )
    return exclude_key_prefixes(valid_coordinates(joined)).select(
        "county_fips", "latitude", "longitude", "expected_annual_loss", "var_95", "lambda_hat")


def mainland_centres(centroids: DataFrame, freq: DataFrame) -> DataFrame:
    """Centres of the counties that ``county_geo_risk`` holds. Every county with a
    frequency gets a simulated loss, so the simulation needn't run to name them."""
    known = centroids.join(freq.select("county_fips"), "county_fips", "left_semi")
    return exclude_key_prefixes(valid_coordinates(known))


def missing_map_counties(lonlat: DataFrame, annual_loss: DataFrame) -> DataFrame:
    """Counties with a boundary but no loss row, which get the national fill-in."""
    return (
        lonlat.where(F.col("geometry").isNotNull()).select("county_fips", "geometry")
        .join(annual_loss.select("county_fips"), "county_fips", "left_anti")
        .dropDuplicates(["county_fips"])
    )


def mapped_risk_rows(lonlat: DataFrame, annual_loss: DataFrame) -> DataFrame:
    """Map rows of counties with a boundary and a loss row."""
    return (
        lonlat.where(F.col("geometry").isNotNull())
        .join(annual_loss, "county_fips")
        .select(
            "county_fips", "geometry",
            F.col("lambda_hat_rounded").alias("poisson_frequency"),
            "prob_at_least_one_event", "total_events", "years_observed",
            F.col("expected_annual_loss").alias("compound_risk"),
            F.col("var_95").alias("risk_95th_percentile"),
            F.col("var_99").alias("risk_99th_percentile"),
            F.col("std_dev").alias("risk_std_dev"),
        )
    )


def national_averages(mapped: DataFrame) -> DataFrame:
    """Plain means of the six map metrics over the mapped counties (one row)."""
    return mapped.agg(*[F.avg(m).alias(a) for m, a in zip(MAP_METRICS, AVERAGE_NAMES)])


def compound_risk_map(lonlat: DataFrame, annual_loss: DataFrame, expected_severity: float) -> DataFrame:
    """Final county risk map: mapped rows, plus national averages for counties
    with a boundary but no loss row (marked by 0 years observed). The averages are
    one row of six numbers, attached as literals."""
    mapped = mapped_risk_rows(lonlat, annual_loss)
    avg = national_averages(mapped).first()
    missing = missing_map_counties(lonlat, annual_loss)
    filled = missing.select(
        "county_fips", "geometry",
        *[F.lit(avg[a]).cast("double").alias(m) for m, a in zip(MAP_METRICS[:2], AVERAGE_NAMES[:2])],
        F.lit(0).cast("long").alias("total_events"), F.lit(0).cast("long").alias("years_observed"),
        *[F.lit(avg[a]).cast("double").alias(m) for m, a in zip(MAP_METRICS[2:], AVERAGE_NAMES[2:])],
    )
    return mapped.unionByName(filled).withColumn("expected_severity", F.lit(expected_severity).cast("double"))


def ordered_output(df: DataFrame, keys) -> DataFrame:
    """Rows sorted ascending by ``keys`` with NULLs last, for stored tables that are
    read by people (county, county and year, label). A range-partitioned sort."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
