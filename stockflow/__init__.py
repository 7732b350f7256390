"""stockflow: monthly stock-and-flow panels of formal jobs on Spark.

The package turns landed monthly movement files (hires and separations in
three feeds: on-time, late filings and cancellations) and a yearly census of
job links into a dense monthly panel of job stocks per cell
(municipality, education, race, sex), with a 12-row lag.

Sub-packages:

- ``functions``: column expressions (typing, wage parsing, recodes, dates).
- ``sources``: landing log, typed movement lines, census, code tables,
  manifests, file fetch and archive/delimited scans.
- ``operators``: reusable DataFrame operators (dense grid, reconciliation,
  flow pivot, running stock, ranking, ordinals).
- ``plans``: the named jobs built from those pieces.
- ``sinks``: report export (Parquet by year, one workbook per year).
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

from stockflow.params import Params

__all__ = ["Params"]
