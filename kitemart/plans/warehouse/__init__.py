"""The marketing warehouse: two dimensions and four facts built from five raw sources.

The measures keep the arithmetic of the source warehouse's SQL definitions, including
their join fan-out, but are computed from per-key summaries so that the fan-out is
never materialised except in ``dim_user``, whose rows are the fan-out by definition.
"""
