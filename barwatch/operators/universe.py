"""Index constituents: newest snapshot, clean universe and membership changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.errors import EmptyInputError
from barwatch.functions.dates import iso_text_to_date
from barwatch.functions.ranking import with_position
from barwatch.sources.schemas import VENDOR_UNIVERSE_COLUMNS


def ingestion_day(df: DataFrame, column: str = "ingestion_date"):
    """The landing day of each row: ISO text read as a date, or the date itself."""
    if dict(df.dtypes)[column] == "string":
        return iso_text_to_date(F.col(column))
    return F.col(column)


def newest_day(df: DataFrame, column: str = "ingestion_date") -> dt.date:
    """The newest landing day of a table; an empty table is an error."""
    row = df.select(F.max(ingestion_day(df, column)).alias("d")).first()
    if row is None or row["d"] is None:
        raise EmptyInputError("the table holds no landing day")
    return row["d"]


def newest_snapshot(universe: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The rows of the newest constituent snapshot, copies kept, columns unchanged."""
    day = newest_day(universe) if day is None else day
    return universe.filter(ingestion_day(universe) == F.lit(day))


def landed_snapshot(universe: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The newest snapshot as a bronze landing: vendor fields unchanged, the day as a date."""
    day = newest_day(universe) if day is None else day
    rows = newest_snapshot(universe, day)
    if rows.isEmpty():
        raise EmptyInputError(f"the constituent snapshot of {day} is empty")
    return rows.select(*VENDOR_UNIVERSE_COLUMNS, F.lit(day).alias("ingestion_date"))


def member_symbols(universe: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Distinct symbols of the newest snapshot: the symbols a refresh loads and signals cover.

    Without ``day`` the newest day is a scalar subquery, planned into the same
    job instead of a separate action.
    """
    if day is None:
        newest = universe.select(F.max(ingestion_day(universe))).scalar()
        return universe.filter(ingestion_day(universe) == newest).select("symbol").distinct()
    return newest_snapshot(universe, day).select("symbol").distinct()


def sorted_symbols(universe: DataFrame) -> DataFrame:
    """Distinct newest-snapshot symbols numbered in code-point order."""
    return with_position(member_symbols(universe), [F.col("symbol").asc()])


def silver_universe(universe: DataFrame) -> DataFrame:
    """One row per symbol with its newest attributes and whether it is still a member.

    A single aggregate keeps, per symbol, the row of its newest landing day; the
    partial aggregation collapses copies before the shuffle.
    """
    day = newest_day(universe)
    newest = universe.groupBy("symbol").agg(
        F.max(
            F.struct(
                ingestion_day(universe).alias("day"),
                F.col("name"),
                F.col("sector"),
                F.col("subSector"),
            )
        ).alias("u")
    )
    return newest.select(
        "symbol",
        F.col("u.name").alias("company_name"),
        F.col("u.sector").alias("sector"),
        F.col("u.subSector").alias("sub_sector"),
        F.coalesce(F.col("u.day") == F.lit(day), F.lit(False)).alias("is_active"),
    )


def silver_universe_all_rows(universe: DataFrame) -> DataFrame:
    """Every snapshot row renamed and marked active: the compatibility form that repeats bars."""
    return universe.select(
        "symbol",
        F.col("name").alias("company_name"),
        "sector",
        F.col("subSector").alias("sub_sector"),
        F.lit(True).alias("is_active"),
    )


def membership_changes(universe: DataFrame) -> DataFrame:
    """Symbols that joined or left between consecutive snapshot days."""
    presence = universe.select(ingestion_day(universe).alias("day"), "symbol").distinct()
    # One row per landing day, so the unpartitioned lag stays small.
    days = presence.select("day").distinct().withColumn(
        "prev_day", F.lag("day").over(Window.orderBy("day"))
    ).filter(F.col("prev_day").isNotNull())
    added = (
        presence.join(days, "day")
        .join(
            presence.withColumnRenamed("day", "prev_day"),
            ["prev_day", "symbol"],
            "left_anti",
        )
        .select(F.col("day").alias("ingestion_date"), "symbol", F.lit("added").alias("change"))
    )
    removed = (
        presence.withColumnRenamed("day", "prev_day")
        .join(days, "prev_day")
        .join(presence, ["day", "symbol"], "left_anti")
        .select(F.col("day").alias("ingestion_date"), "symbol", F.lit("removed").alias("change"))
    )
    return added.unionByName(removed)
