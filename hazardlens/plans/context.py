"""One run's view of the input tables and the stages built from them.

``StormRisk`` reads the four input tables of a data folder and exposes every
stage of the ingest and risk model as a lazily built, memoised ``DataFrame``.
Stages that several later steps read (the panel, frequencies, annual losses,
boundaries) are persisted, so one run computes each of them once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hazardlens.operators import (
    events, frequency, layers, panel, pivot, scenarios, shapes, siting, stats, vulnerability,
)
from hazardlens.session import read_table
from hazardlens.sources import storm_files

DEFAULT_SEED = 36


class StormRisk:
    def __init__(self, spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                 trials: int = scenarios.DEFAULT_TRIALS, starts: int = siting.N_STARTS):
        self.spark = spark
        self.data_dir = data_dir
        self.seed = seed
        self.trials = trials
        self.starts = starts
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # -- inputs
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def listing(self) -> DataFrame:
        return self.table("storm_files")

    @cached_property
    def details(self) -> DataFrame:
        return self.table("storm_details")

    @cached_property
    def census(self) -> DataFrame:
        return self.table("census_vulnerability")

    @cached_property
    def tracts(self) -> DataFrame:
        return self.table("tract_shapes")

    # -- ingest and cleaning
    @cached_property
    def selection(self) -> DataFrame:
        return storm_files.select_detail_files(self.listing)

    @cached_property
    def raw(self) -> DataFrame:
        return storm_files.landed_records(self.details, self.selection)

    @cached_property
    def clean(self) -> DataFrame:
        return events.clean_events(self.raw)

    @cached_property
    def severe(self) -> DataFrame:
        return events.severe_events(self.clean)

    @cached_property
    def direct(self) -> DataFrame:
        return events.direct_severe_events(self.clean)

    @cached_property
    def type_counts(self) -> DataFrame:
        # Counties x labels rows; kept so the label catalog and the pivot share
        # one pass over the events.
        return self._keep(pivot.severe_type_counts(self.direct))

    @cached_property
    def type_catalog(self) -> DataFrame:
        return pivot.event_type_catalog(self.type_counts)

    @cached_property
    def type_pivot(self) -> DataFrame:
        return pivot.event_type_pivot(self.type_counts, self.type_catalog)

    @cached_property
    def episodes(self) -> DataFrame:
        return panel.county_episodes(self.severe)

    @cached_property
    def panel(self) -> DataFrame:
        return self._keep(panel.dense_panel(self.episodes))

    @cached_property
    def frequency(self) -> DataFrame:
        return self._keep(frequency.county_frequency(self.panel))

    # -- census and severity
    @cached_property
    def census_counties(self) -> DataFrame:
        return vulnerability.census_counties(self.census)

    @cached_property
    def vulnerability_means(self) -> DataFrame:
        return vulnerability.vulnerability_means(self.census_counties)

    @cached_property
    def imputed(self) -> DataFrame:
        return vulnerability.impute_vulnerability(self.panel, self.census_counties, self.vulnerability_means)

    @cached_property
    def intensity(self) -> DataFrame:
        return vulnerability.casualty_intensity(self.imputed)

    @cached_property
    def severity_sample(self) -> DataFrame:
        return vulnerability.severity_sample(self.intensity)

    @cached_property
    def severity_fit(self) -> DataFrame:
        return stats.fit_weibull(self.severity_sample, "intensity")

    @cached_property
    def severity_params(self):
        return self.severity_fit.first()

    # -- simulation
    @cached_property
    def scenarios(self) -> DataFrame:
        p = self.severity_params
        return scenarios.loss_scenarios(self.frequency, p["shape"], p["scale"], self.trials, self.seed)

    @cached_property
    def annual_loss(self) -> DataFrame:
        p = self.severity_params
        return self._keep(scenarios.annual_loss(self.frequency, p["shape"], p["scale"], self.trials, self.seed))

    # -- geometry and layers
    @cached_property
    def boundaries(self) -> DataFrame:
        return self._keep(shapes.dissolve(shapes.fit_tracts(self.tracts)))

    @cached_property
    def risk_layer(self) -> DataFrame:
        return layers.county_risk_layer(self.boundaries, self.frequency)

    @cached_property
    def lonlat(self) -> DataFrame:
        return self._keep(layers.lonlat_layer(self.risk_layer))

    @cached_property
    def centroids(self) -> DataFrame:
        return layers.county_centroids(self.lonlat)

    @cached_property
    def geo_risk(self) -> DataFrame:
        return self._keep(layers.county_geo_risk(self.centroids, self.annual_loss, self.lonlat))

    @cached_property
    def risk_map(self) -> DataFrame:
        return layers.compound_risk_map(self.lonlat, self.annual_loss,
                                        self.severity_params["expected_severity"])

    # -- siting
    @cached_property
    def scaled(self) -> DataFrame:
        return self._keep(siting.scaled_coordinates(layers.mainland_centres(self.centroids, self.frequency)))

    @cached_property
    def service_areas(self) -> DataFrame:
        return self._keep(siting.depot_service_areas(self.scaled, seed=self.seed, starts=self.starts))

    @cached_property
    def risk_clusters(self) -> DataFrame:
        return self._keep(siting.risk_weighted_clusters(self.geo_risk, seed=self.seed, starts=self.starts))

    @cached_property
    def depots(self) -> DataFrame:
        return siting.depot_locations(self.service_areas, self.geo_risk)
