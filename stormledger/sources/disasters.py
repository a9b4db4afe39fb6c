"""The disaster profile export, read as text, cleaned and typed.

A machine-tag row of hashtags follows the header, some years are written
as ``2019.0`` or left blank, and counts and damages are plain decimal text
that may be blank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.operators.joins import broadcast_dimension

# Disaster subgroups kept as climate-related.
CLIMATE_SUBGROUPS = ["Climatological", "Meteorological", "Hydrological"]
# Years of the weather record.
DEFAULT_YEARS = (2016, 2025)
COUNT_COLUMNS = ["total_events", "total_affected", "total_deaths"]
AMOUNT_COLUMNS = ["total_damage_usd_original", "total_damage_usd_adjusted", "cpi"]
TEXT_COLUMNS = ["country", "disaster_group", "disaster_type", "disaster_subtype"]
COLUMNS = ["year", "country", "iso3", "disaster_group", "disaster_subgroup", "disaster_type",
           "disaster_subtype", *COUNT_COLUMNS, *AMOUNT_COLUMNS]


# Header of the disaster profile export, in file order, and the column each
# becomes; the subgroup header is misspelt in the export itself.
EXPORT_HEADERS = {
    "Year": "year",
    "Country": "country",
    "ISO": "iso",
    "Disaster Group": "disaster_group",
    "Disaster Subroup": "disaster_subroup",
    "Disaster Type": "disaster_type",
    "Disaster Subtype": "disaster_subtype",
    "Total Events": "total_events",
    "Total Affected": "total_affected",
    "Total Deaths": "total_deaths",
    "Total Damage (USD, original)": "total_damage_usd_original",
    "Total Damage (USD, adjusted)": "total_damage_usd_adjusted",
    "CPI": "cpi",
}


def canonical_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename export headers to snake case; the correctly spelt subgroup header is accepted too."""
    mapping = dict(mapping or EXPORT_HEADERS)
    mapping.setdefault("Disaster Subgroup", "disaster_subroup")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def read_disaster_sheet(spark, path: str) -> DataFrame:
    """Read a CSV export of the disaster sheet as text columns with canonical names.

    Every column stays text (the tag row and blanks are dealt with by
    :func:`load_disasters`); quoted fields may hold commas.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("multiLine", False).csv(path)
    return canonical_columns(raw).select(*[F.col(c).cast("string") for c in
                                           ["year", "country", "iso", "disaster_group", "disaster_subroup",
                                            "disaster_type", "disaster_subtype", *COUNT_COLUMNS, *AMOUNT_COLUMNS]])


def numeric_year(text: Column) -> Column:
    """A year read as a number: ``2019`` and ``2019.0`` give 2019; tags and blanks give null."""
    return F.floor(text.try_cast("double")).cast("int")


def _count(text: Column) -> Column:
    as_int = text.try_cast("bigint")
    as_double = text.try_cast("double")
    return F.coalesce(as_int, F.when(as_double == F.floor(as_double), as_double.cast("bigint")))


def with_numeric_year(sheet: DataFrame) -> DataFrame:
    """Rows whose year reads as a number, with it as an integer."""
    return (sheet.withColumn("_year", numeric_year(F.col("year")))
            .where(F.col("_year").isNotNull())
            .withColumn("year", F.col("_year")).drop("_year"))


def load_disasters(sheet: DataFrame, codes: DataFrame, years: tuple[int, int] = DEFAULT_YEARS,
                   subgroups: list[str] | None = None) -> DataFrame:
    """Typed climate disasters of coded countries within the year range.

    The code must equal an ``iso3`` of ``codes`` exactly (no trimming or case
    folding); exact repeated sheet rows are all kept.
    """
    subgroups = subgroups or CLIMATE_SUBGROUPS
    lo, hi = years
    coded = broadcast_dimension(codes.select(F.col("iso3").alias("iso")).distinct())
    kept = (with_numeric_year(sheet)
            .where(F.col("year").between(lo, hi))
            .where(F.col("disaster_subroup").isin(*subgroups))
            .join(coded, "iso", "left_semi"))
    return kept.select(
        "year", *[F.col(c) for c in ["country"]],
        F.col("iso").alias("iso3"), "disaster_group",
        F.col("disaster_subroup").alias("disaster_subgroup"), "disaster_type", "disaster_subtype",
        *[_count(F.col(c)).alias(c) for c in COUNT_COLUMNS],
        *[F.col(c).try_cast("double").alias(c) for c in AMOUNT_COLUMNS],
    )


def countries_missing_disasters(codes: DataFrame, disasters: DataFrame) -> DataFrame:
    """Coded countries with no kept climate disaster."""
    return (codes.select("iso3", "country")
            .join(disasters.select("iso3").distinct(), "iso3", "left_anti"))


def disaster_distinct_values(sheet: DataFrame, disasters: DataFrame) -> DataFrame:
    """Distinct groups and subgroups of the sheet and the codes kept after cleaning."""
    rows = with_numeric_year(sheet)
    groups = rows.select(F.lit("disaster_group").alias("column_name"), F.col("disaster_group").alias("value"))
    subgroups = rows.select(F.lit("disaster_subgroup").alias("column_name"), F.col("disaster_subroup").alias("value"))
    codes = disasters.select(F.lit("iso3").alias("column_name"), F.col("iso3").alias("value"))
    return groups.unionByName(subgroups).unionByName(codes).where(F.col("value").isNotNull()).distinct()
