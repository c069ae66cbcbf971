"""Estimated prices of calendar nights, those without a published price included.

The logarithm of a night's price is modelled as its listing's level plus the pull of season and
weekday. The pull is a regression per city, drawn towards that of all cities where a city has few
nights. A night's own price never reaches its estimate: the pull comes from other groups of
listings, and the level leaves the night itself out. Levels are sums of whole numbers, so taking a
night out of them is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.functions.parsing import parse_date, parse_price
from lodgepole.operators.joins import deal
from lodgepole.sources.workspace import materialise

GROUPS = 5  # groups of listings; each is priced by what the others teach
UNIT = 1 << 20  # logarithms and traits are kept as whole multiples of 1 / UNIT
CITY_WEIGHT = 200.0  # nights a city needs before its own season outweighs the common one
WEEKDAYS = range(2, 8)  # Monday to Saturday beside Sunday
TRAITS = 4 + len(WEEKDAYS)


def _traits(date: Column) -> list[Column]:
    """Two waves over the year and the weekday, in units."""
    angle = F.dayofyear(date) * (2 * np.pi / 365.25)
    waves = [wave(angle * k) for k in (1, 2) for wave in (F.sin, F.cos)]
    return [F.rint(v * UNIT).cast("long") for v in waves] + [F.when(F.dayofweek(date) == d, UNIT).otherwise(0).cast("long") for d in WEEKDAYS]


def _weighted(traits: list[Column]) -> Column:
    """What season and weekday add to a logarithm by the row's `pull`, for traits given in units; 0 where nothing was learned."""
    return F.coalesce(sum((F.get("pull", F.lit(k)) * t for k, t in enumerate(traits)), F.lit(0.0)) / UNIT, F.lit(0.0))


def _nights(calendar: DataFrame, asked: DataFrame) -> DataFrame:
    """One row per city, listing and date, with the mean of its prices above zero and that mean's logarithm.

    Each row also has its listing's totals over priced nights (n, log_sum and the sums of the traits)
    and its own asked price. All of this is found where the listing's nights meet, so that later
    steps need no shuffle of the nights. Repeated rows are reduced to one per night before that.
    """
    rows, listing = calendar.count(), ["city", "listing_id"]
    typed = calendar.select("city", "listing_id", parse_date("date").alias("date"), parse_price("price").alias("price")).where("date is not null")
    nights = deal(typed, rows, *listing, "date").groupBy(*listing, "date").agg(F.avg(F.when(F.col("price") > 0, F.col("price"))).alias("known_price"))
    nights = deal(nights, rows, *listing).withColumn("log", F.rint(F.ln("known_price") * UNIT).cast("long"))
    whole = Window.partitionBy(*listing)
    traits = {f"sum{k}": F.sum(F.when(F.col("log").isNotNull(), t)).over(whole) for k, t in enumerate(_traits(F.col("date")))}
    totals = {"n": F.count("log").over(whole), "log_sum": F.sum("log").over(whole)}
    return nights.select("*", *(total.alias(name) for name, total in (totals | traits).items())).join(deal(asked, rows, *listing), listing, "left")


def _products(nights: DataFrame) -> DataFrame:
    """Per city and group of listings, the summed products a regression needs, measured from each listing's means."""
    width = TRAITS + 1
    upper = np.triu_indices(width)
    names = [f"t{k}" for k in range(TRAITS)]

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (city, group), rows in batch.groupby(["city", "part"], dropna=False):
                values = rows[[*names, "log"]].to_numpy(float)
                sums = (values.T @ values)[upper]
                yield pd.DataFrame({"city": city, "part": group, "place": np.arange(len(sums)), "total": sums})

    parts = nights.mapInPandas(multiply, "city string, part int, place int, total double")
    return parts.groupBy("city", "part", "place").agg(F.sum("total").alias("total"))


def _pull(products: DataFrame) -> DataFrame:
    """The regression's weights per city and group, learned from the other groups: (city, part, pull)."""
    width = TRAITS + 1
    upper = np.triu_indices(width)

    def matrices(rows: pd.DataFrame) -> np.ndarray:
        """For every group, the products of all other groups."""
        own = np.zeros((GROUPS, width, width))
        part, place = rows["part"].to_numpy(int), rows["place"].to_numpy(int)
        np.add.at(own, (part, upper[0][place], upper[1][place]), rows["total"].to_numpy(float))
        own = own + np.triu(own, 1).transpose(0, 2, 1)
        return np.stack([own[np.arange(GROUPS) != g].sum(axis=0) for g in range(GROUPS)])

    def solve(sums: np.ndarray, towards: np.ndarray, weight: float) -> np.ndarray:
        held = weight * np.eye(TRAITS)
        return np.linalg.solve(sums[:-1, :-1] + held, sums[:-1, -1] + held @ towards)

    # A few hundred numbers, whatever the number of cities.
    everywhere = matrices(products.groupBy("part", "place").agg(F.sum("total").alias("total")).toPandas())
    common = [solve(everywhere[g], np.zeros(TRAITS), 1.0) for g in range(GROUPS)]

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        sums = matrices(rows)
        pulls = [solve(sums[g], common[g], CITY_WEIGHT / 4).tolist() for g in range(GROUPS)]
        return pd.DataFrame({"city": rows["city"].iloc[0], "part": range(GROUPS), "pull": pulls})

    return products.groupBy("city").applyInPandas(learn, "city string, part int, pull array<double>")


def estimate_night_prices(calendar: DataFrame, clean: DataFrame) -> DataFrame:
    """The known and the estimated price of every night of `calendar`.

    A night whose listing has no other priced night takes its level from the listing's own price in
    the cleaned listings `clean`, else from the other nights of its city, else from all others. The
    estimate is null only where none of these exists.
    """
    asked = clean.groupBy("city", F.col("id").alias("listing_id")).agg(F.ln(F.max_by("price", F.struct("line_no", "price"))).alias("asked"))
    part = F.pmod(F.xxhash64("listing_id"), F.lit(GROUPS)).cast("int").alias("part")
    nights = materialise(_nights(calendar, asked), "night-prices").withColumn("part", part)
    priced = nights.where("log is not null")
    placed = "city is not null and listing_id is not null"
    centred = priced.where(placed).select(
        "city", "part", ((F.col("log") - F.col("log_sum") / F.col("n")) / UNIT).alias("log"),
        *(((t - F.col(f"sum{k}") / F.col("n")) / UNIT).alias(f"t{k}") for k, t in enumerate(_traits(F.col("date")))))
    pull = _pull(materialise(_products(centred), "night-products"))

    by_city = materialise(priced.groupBy("city").agg(F.count("log").alias("city_n"), F.sum("log").alias("city_sum")), "night-levels")
    overall = by_city.agg(F.sum("city_n").alias("all_n"), F.sum("city_sum").alias("all_sum"))
    # What is known of a city is a few numbers.
    rows = (
        nights.where(placed).join(F.broadcast(by_city), "city", "left").join(F.broadcast(pull), ["city", "part"], "left").crossJoin(F.broadcast(overall))
        .withColumn("pull_sum", _weighted([F.col(f"sum{k}") for k in range(TRAITS)])).withColumn("own_pull", _weighted(_traits(F.col("date"))))
    )
    is_priced = F.col("log").isNotNull().cast("long")

    def others(total: str, count: str) -> Column:
        """Mean logarithm of all priced nights in a total but the row's own; null without any."""
        left = F.col(count) - is_priced
        return F.when(left > 0, (F.col(total) - F.coalesce("log", F.lit(0))) / left / UNIT)

    usual_pull = (F.col("pull_sum") - F.col("own_pull") * is_priced) / F.nullif(F.col("n") - is_priced, F.lit(0))
    level = F.coalesce(others("log_sum", "n") - usual_pull, "asked", others("city_sum", "city_n"), others("all_sum", "all_n"))
    return rows.select("city", "listing_id", "date", "known_price", F.exp(level + F.col("own_pull")).alias("estimated_price"))
