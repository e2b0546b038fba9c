"""Validated file loading and data-quality checks on Spark.

The package reads landed delimited files, types them by declared
contracts, explains the lines it rejects, publishes feeds that pass and
runs SQL rule suites and metric sets over the published tables. Every
report is a Spark DataFrame.

Layout:

* ``functions``  - column expressions: field splitting, value parsing and
  small text helpers.
* ``sources``    - landed files as numbered lines, typed and permissive
  delimited scans, workbooks, JSON and Parquet readers.
* ``operators``  - contracts, validation, file reports, rules, metrics,
  sinks and table registration.
* ``plans``      - whole jobs: validated load, batch load and
  load-then-check.
* ``streaming``  - continuous loading of files as they land.
"""

from loadgate.session import scratch_path, scratch_root

__all__ = ["scratch_path", "scratch_root"]
