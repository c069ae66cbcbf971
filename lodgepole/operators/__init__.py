"""Table transforms: cleaning, enrichment, column normalisation, profiling, warehouse builders, loading."""
