"""DataFrame-to-DataFrame operators: geography, skew-aware joins, measure families, the mart, cleaning and roll-ups."""
