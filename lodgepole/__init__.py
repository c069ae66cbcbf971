"""lodgepole: a Spark-native warehouse and reporting library for multi-city short-term-rental data.

Raw listings, calendars and neighbourhood lists of many cities are profiled, cleaned, enriched and
loaded into a four-table star schema (dim_listing, dim_host, dim_neighbourhood, fact_availability),
then reported on. Every step is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst can push filters and projections down and plan the joins.

Subpackages:
    functions   column expressions for the parsing and rounding rules
    sources     readers and writers (landed tables, raw CSV files, staging, JSON reports)
    operators   table transforms: cleaning, enrichment, profiling, warehouse builders, loading
    plans       reports, audits and the multi-stage jobs
    streaming   Structured Streaming versions of the calendar load and listing cleaning
"""

__version__ = "0.1.0"
