"""Reusable table operators: DataFrame in, DataFrame out, configured by column names."""
from orderlens.operators.selection import asof_pick, top_with_ties

__all__ = [
    "asof_pick",
    "top_with_ties",
]
