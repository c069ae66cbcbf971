"""Profiles of the raw and cleaned listings, per city or as one dataset.

Each city's dataset has the raw columns its file layout carries (not the landing columns), so a
column a city's file lacks is not reported for that city. Cities without rows still get one row
per column, with row_count 0 and null rates, stats and samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgepole.operators.normalisation import absent_columns
from lodgepole.operators.profiling import PROFILE_COLUMNS, column_kinds, column_stats, duplicate_counts, profile, string_samples
from lodgepole.schemas import RAW_LISTING_COLUMNS

RAW_SUFFIX = "_raw"
ALL_RAW_DATASET = "listings_raw"


def city_dataset_columns(city_sources: DataFrame, suffix: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """(dataset, column_name, ordinal) for every configured city, from its file's columns."""
    lacking = absent_columns(city_sources)
    return city_sources.select(
        F.concat(F.col("city"), F.lit(suffix)).alias("dataset"),
        F.posexplode(F.filter(F.array(*map(F.lit, RAW_LISTING_COLUMNS + extra)), lambda c: ~F.array_contains(lacking, c))).alias("ordinal", "column_name"),
    ).select("dataset", "column_name", F.col("ordinal").cast("int").alias("ordinal"))


def raw_city_rows(listings: DataFrame, suffix: str = RAW_SUFFIX) -> DataFrame:
    """Scanned listings labelled by city dataset, raw columns plus the file order."""
    return listings.select(
        F.concat(F.col("city"), F.lit(suffix)).alias("dataset"), *RAW_LISTING_COLUMNS, "line_no"
    )


def raw_city_profile(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Full profile of each city's raw listings (dataset '<city>_raw')."""
    rows = raw_city_rows(listings)
    return profile(rows, city_dataset_columns(city_sources, RAW_SUFFIX), order=["line_no"])


def clean_city_profile(clean: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Full profile of each city's cleaned listings (dataset '<city>'), as text files hold
    them: dates become ISO text, is_valid is profiled for nulls only."""
    rows = clean.select(
        F.col("city").alias("dataset"),
        *[
            F.date_format(c, "yyyy-MM-dd").alias(c) if c in ("host_since", "last_review") else F.col(c)
            for c in RAW_LISTING_COLUMNS
        ],
        "is_valid",
        "line_no",
    )
    return profile(rows, city_dataset_columns(city_sources, "", ("is_valid",)), order=["line_no"])


def all_raw_profile(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    """Profile of every city's raw listings as one dataset, file order = run order, line_no."""
    # The label is built from a column (an empty substring appended): a literal label would be
    # folded into the joins on dataset, leaving them without keys.
    label = F.concat_ws("", F.lit(ALL_RAW_DATASET), F.substring("city", 1, 0))
    rows = listings.join(city_sources.select("city", "run_order"), "city", "left").select(
        label.alias("dataset"), *RAW_LISTING_COLUMNS, "run_order", "line_no"
    )
    spark = listings.sparkSession
    cols = spark.createDataFrame(
        [(ALL_RAW_DATASET, c, i) for i, c in enumerate(RAW_LISTING_COLUMNS)],
        "dataset string, column_name string, ordinal int",
    )
    return profile(rows, cols, order=["run_order", "line_no"])


def report_columns(p: DataFrame) -> DataFrame:
    return p.select(*PROFILE_COLUMNS)


def city_kinds(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    """(dataset, column_name, kind) per city; needs only the statistics aggregation."""
    stats = column_stats(raw_city_rows(listings), RAW_LISTING_COLUMNS)
    cols = city_dataset_columns(city_sources, RAW_SUFFIX)
    j = cols.join(stats, ["dataset", "column_name"], "left")
    types = {c: t for c, t in _raw_types(listings).items()}
    type_map = F.create_map(*[x for c in RAW_LISTING_COLUMNS for x in (F.lit(c), F.lit(types[c]))])
    j = j.withColumn("type_class", F.coalesce("type_class", F.element_at(type_map, F.col("column_name"))))
    return j.select("dataset", "column_name", column_kinds(j).alias("kind"))


def raw_classes(listings: DataFrame) -> dict[str, str]:
    """The class (int, double, string or other) of each raw listings column."""
    types = _raw_types(listings)
    return {c: types[c] for c in RAW_LISTING_COLUMNS}


def _raw_types(listings: DataFrame) -> dict[str, str]:
    from lodgepole.operators.profiling import _type_class

    return {f.name: _type_class(f.dataType) for f in listings.schema.fields}


def city_shape(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    """(dataset, row_count, column_count) per configured city."""
    cols = city_dataset_columns(city_sources, RAW_SUFFIX).groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("column_count")
    )
    rows = raw_city_rows(listings).groupBy("dataset").agg(F.count(F.lit(1)).alias("row_count"))
    return cols.join(rows, "dataset", "left").select(
        "dataset", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"), "column_count"
    )


def city_duplicates(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    """(dataset, duplicate_count) per configured city."""
    d = duplicate_counts(raw_city_rows(listings), RAW_LISTING_COLUMNS)
    labels = city_sources.select(F.concat(F.col("city"), F.lit(RAW_SUFFIX)).alias("dataset"))
    return labels.join(d, "dataset", "left").select(
        "dataset", F.coalesce("duplicate_count", F.lit(0).cast("bigint")).alias("duplicate_count")
    )


def city_null_rates(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    p = raw_city_profile(listings, city_sources)
    return p.select("dataset", "column_name", "null_rate_pct")


def city_numeric_stats(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    p = raw_city_profile(listings, city_sources)
    return p.where(F.col("kind") == "numeric").select(
        "dataset", "column_name", "min_int", "max_int", "min_value", "max_value", "mean_value"
    )


def city_string_samples(listings: DataFrame, city_sources: DataFrame) -> DataFrame:
    """(dataset, column_name, sample_rank, value) for each city's string-kind columns."""
    samples = string_samples(raw_city_rows(listings), RAW_LISTING_COLUMNS, ["line_no"])
    kinds = city_kinds(listings, city_sources).where(F.col("kind") == "string")
    return samples.join(kinds.select("dataset", "column_name"), ["dataset", "column_name"], "left_semi")


# Reference SQL (DuckDB) of the per-city raw profiles, over views named after the landed tables.
def _profile_sql():
    from lodgepole.functions import sql_rules as R
    from lodgepole.operators.cleaning import CLEAN_LISTINGS_CTES_SQL
    from lodgepole.schemas import RAW_LISTING_FIELDS

    w = f"WITH {CLEAN_LISTINGS_CTES_SQL}"
    per_col = []
    samples = []
    for name, typ in RAW_LISTING_FIELDS:
        c = f"l.{name}"
        if typ == "string":
            kind = f"CASE WHEN count({c}) FILTER (WHERE NOT {R.is_plain_number(c)}) = 0 THEN 'numeric' ELSE 'string' END"
            mn, mx, av = (f"min({R.number(c)})", f"max({R.number(c)})", f"avg({R.number(c)})")
            mi = ma = "NULL::BIGINT"
        elif typ == "bigint":
            kind = "'numeric'"
            mi, ma, av = f"min({c})", f"max({c})", f"avg({c})"
            mn = mx = "NULL::DOUBLE"
        else:
            kind = "'numeric'"
            mn, mx, av = f"min({c})", f"max({c})", f"avg({c})"
            mi = ma = "NULL::BIGINT"
        per_col.append(
            f"SELECT s.city || '_raw' AS dataset, '{name}' AS column_name, {kind} AS kind, "
            f"CASE WHEN count(l.city) > 0 THEN round_even(((count(l.city) - count({c}))::DOUBLE / count(l.city) * 100) * 100, 0) / 100 END AS null_rate_pct, "
            f"{mi} AS min_int, {ma} AS max_int, {mn} AS min_value, {mx} AS max_value, {av} AS mean_value "
            f"FROM city_sources s LEFT JOIN scanned_listings l ON l.city = s.city "
            f"WHERE NOT {R.layout_lacks(name, 's.layout')} GROUP BY s.city"
        )
        if typ == "string":
            samples.append(
                f"SELECT city || '_raw' AS dataset, '{name}' AS column_name, {name} AS value, min(line_no) AS first_pos "
                f"FROM scanned_listings WHERE {name} IS NOT NULL GROUP BY city, {name}"
            )
    cols = ", ".join(n for n, _ in RAW_LISTING_FIELDS)
    stats = f"{w}, col_stats AS ({' UNION ALL '.join(per_col)})"
    return {
        "profile_column_kinds": f"{stats} SELECT dataset, column_name, kind FROM col_stats",
        "profile_null_rates": f"{stats} SELECT dataset, column_name, null_rate_pct FROM col_stats",
        "profile_numeric_stats": (
            f"{stats} SELECT dataset, column_name, min_int, max_int, min_value, max_value, mean_value "
            f"FROM col_stats WHERE kind = 'numeric'"
        ),
        "profile_string_samples": (
            f"{stats}, firsts AS ({' UNION ALL '.join(samples)}) "
            f"SELECT dataset, column_name, rn AS sample_rank, value FROM ("
            f"SELECT f.*, row_number() OVER (PARTITION BY f.dataset, f.column_name ORDER BY f.first_pos, f.value) AS rn "
            f"FROM firsts f JOIN col_stats k USING (dataset, column_name) WHERE k.kind = 'string') WHERE rn <= 5"
        ),
        "profile_shape": (
            "SELECT s.city || '_raw' AS dataset, count(l.id) AS row_count, "
            "CASE s.layout WHEN 74 THEN 42 WHEN 79 THEN 45 WHEN 85 THEN 45 ELSE 47 END AS column_count "
            "FROM city_sources s LEFT JOIN rental_listings l ON l.city = s.city GROUP BY s.city, s.layout"
        ),
        "profile_duplicates": (
            f"{w} SELECT s.city || '_raw' AS dataset, count(l.city) - count(DISTINCT CASE WHEN l.city IS NOT NULL THEN ROW({cols}) END) AS duplicate_count "
            f"FROM city_sources s LEFT JOIN scanned_listings l ON l.city = s.city GROUP BY s.city"
        ),
    }


_PROFILE_SQL = _profile_sql()
PROFILE_COLUMN_KINDS_SQL = _PROFILE_SQL["profile_column_kinds"]
PROFILE_NULL_RATES_SQL = _PROFILE_SQL["profile_null_rates"]
PROFILE_NUMERIC_STATS_SQL = _PROFILE_SQL["profile_numeric_stats"]
PROFILE_STRING_SAMPLES_SQL = _PROFILE_SQL["profile_string_samples"]
PROFILE_SHAPE_SQL = _PROFILE_SQL["profile_shape"]
PROFILE_DUPLICATES_SQL = _PROFILE_SQL["profile_duplicates"]


def _assembled_profile_sql(per_city: bool, clean: bool = False) -> str:
    """DuckDB SQL of the full profile: per city ('<city>_raw', layout columns) or all raw rows
    as one dataset ('listings_raw', file order = run order, line_no); with `clean`, each city's
    cleaned rows ('<city>', dates as text, is_valid profiled for nulls only)."""
    from lodgepole.functions import sql_rules as R
    from lodgepole.operators.cleaning import CLEAN_LISTINGS_CTES_SQL
    from lodgepole.schemas import RAW_LISTING_FIELDS

    fields = list(RAW_LISTING_FIELDS)
    if clean:
        fields = [(n, "double" if n == "price" else t) for n, t in fields] + [("is_valid", "boolean")]
        src = (
            "SELECT s.city AS dataset, s.layout, l.* EXCLUDE (city, layout, host_since, last_review), "
            "strftime(l.host_since, '%Y-%m-%d') AS host_since, strftime(l.last_review, '%Y-%m-%d') AS last_review, "
            "l.city IS NOT NULL AS present FROM city_sources s LEFT JOIN clean_listings l ON l.city = s.city"
        )
        pos = "line_no"
    elif per_city:
        src = "SELECT s.city || '_raw' AS dataset, s.layout, l.* EXCLUDE (city, layout) , l.city IS NOT NULL AS present FROM city_sources s LEFT JOIN scanned_listings l ON l.city = s.city"
        pos = "line_no"
    else:
        src = "SELECT 'listings_raw' AS dataset, 90 AS layout, l.* EXCLUDE (layout), s.run_order, TRUE AS present FROM scanned_listings l LEFT JOIN city_sources s USING (city)"
        pos = "run_order, line_no"
    parts, samples = [], []
    for i, (name, typ) in enumerate(fields):
        c = f"p.{name}"
        if typ == "boolean":
            kind = "'other'"
            mi = ma = "NULL::BIGINT"
            mn = mx = av = "NULL::DOUBLE"
        elif typ == "string":
            kind = f"CASE WHEN count({c}) FILTER (WHERE NOT {R.is_plain_number(c)}) = 0 THEN 'numeric' ELSE 'string' END"
            mi = ma = "NULL::BIGINT"
            mn, mx, av = f"min({R.number(c)})", f"max({R.number(c)})", f"avg({R.number(c)})"
        elif typ == "bigint":
            kind = "'numeric'"
            mi, ma, av = f"min({c})", f"max({c})", f"avg({c})"
            mn = mx = "NULL::DOUBLE"
        else:
            kind = "'numeric'"
            mi = ma = "NULL::BIGINT"
            mn, mx, av = f"min({c})", f"max({c})", f"avg({c})"
        lacks = R.layout_lacks(name, "p.layout") if (per_city or clean) and name != "is_valid" else "FALSE"
        parts.append(
            f"SELECT p.dataset, {i} AS ordinal, '{name}' AS column_name, {kind} AS kind, count(*) FILTER (WHERE p.present) AS n, "
            f"count({c}) AS nn, {mi} AS min_int, {ma} AS max_int, {mn} AS min_value, {mx} AS max_value, {av} AS mean_value "
            f"FROM src p WHERE NOT {lacks} GROUP BY p.dataset"
        )
        if typ == "string":
            samples.append(
                f"SELECT dataset, '{name}' AS column_name, {name} AS value, min(({pos})) AS first_pos "
                f"FROM src WHERE {name} IS NOT NULL GROUP BY dataset, {name}"
            )
    cols = ", ".join(n for n, _ in fields)
    return f"""WITH {CLEAN_LISTINGS_CTES_SQL}, src AS ({src}),
per_col AS ({' UNION ALL '.join(parts)}),
firsts AS ({' UNION ALL '.join(samples)}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, column_name ORDER BY first_pos, value) AS rn FROM firsts),
sample_lists AS (SELECT dataset, column_name, list(value ORDER BY rn) AS samples FROM ranked WHERE rn <= 5 GROUP BY ALL),
shape AS (SELECT dataset, count(*) AS column_count FROM per_col GROUP BY dataset),
dups AS (SELECT dataset, count(*) FILTER (WHERE present) - count(DISTINCT CASE WHEN present THEN ROW({cols}) END) AS duplicate_count
         FROM src GROUP BY dataset)
SELECT c.dataset, c.n AS row_count, s.column_count, d.duplicate_count, c.column_name, c.kind,
  CASE WHEN c.n > 0 THEN round_even(((c.n - c.nn)::DOUBLE / c.n * 100) * 100, 0) / 100 END AS null_rate_pct,
  CASE WHEN c.kind = 'numeric' THEN c.mean_value END AS mean_value,
  CASE WHEN c.kind = 'string' THEN l.samples END AS samples,
  CASE WHEN c.kind = 'numeric' THEN c.min_int END AS min_int,
  CASE WHEN c.kind = 'numeric' THEN c.max_int END AS max_int,
  CASE WHEN c.kind = 'numeric' THEN c.min_value END AS min_value,
  CASE WHEN c.kind = 'numeric' THEN c.max_value END AS max_value
FROM per_col c JOIN shape s USING (dataset) JOIN dups d USING (dataset)
LEFT JOIN sample_lists l USING (dataset, column_name)"""


PROFILE_RAW_CITIES_SQL = _assembled_profile_sql(per_city=True)
PROFILE_REPORT_SQL = _assembled_profile_sql(per_city=False)
PROFILE_CLEAN_CITIES_SQL = _assembled_profile_sql(per_city=True, clean=True)
