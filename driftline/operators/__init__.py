"""DataFrame -> DataFrame operators: validation, dedupe, cleansing, metrics, enrichment, checks."""
