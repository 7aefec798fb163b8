"""Order, loyalty and delivery analytics on Spark DataFrames.

The package is layered:

- ``orderlens.sources``: table schemas, readers for the raw tables and writers for job outputs.
- ``orderlens.functions``: column expressions that parse the hand-typed text columns.
- ``orderlens.operators``: reusable table operators (cleaning, id lists, as-of and top-k picks).
- ``orderlens.plans``: the analyses themselves, as functions from DataFrames to a DataFrame.
- ``orderlens.streaming``: incremental versions of some analyses on Structured Streaming.
"""

__version__ = "0.1.0"
