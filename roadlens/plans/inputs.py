"""Standardised inputs shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import standardise as ST
from roadlens.sources import read_table


def counts(spark: SparkSession, data_dir: str, hour_key: str = "round") -> DataFrame:
    return ST.standardise_counts(read_table(spark, data_dir, "tmc_counts"), hour_key)


def era5(spark: SparkSession, data_dir: str, hour_key: str = "round") -> DataFrame:
    return ST.standardise_era5(read_table(spark, data_dir, "era5_hourly"), hour_key)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.standardise_stations(read_table(spark, data_dir, "station_hourly"))


def ksi(spark: SparkSession, data_dir: str, hour_key: str = "round") -> DataFrame:
    return ST.standardise_ksi(read_table(spark, data_dir, "ksi_persons"), hour_key)


def collisions(spark: SparkSession, data_dir: str, hour_key: str = "round") -> DataFrame:
    return ST.standardise_collisions(read_table(spark, data_dir, "police_collisions"), hour_key)
