"""lineweave: turn raw deliveries of line-oriented text files into tables and answers.

The package is organised by layer:

* ``sources``   - reading the raw tables, resolving line deliveries, writing results.
* ``functions`` - Column expressions (regex parsing, exact arithmetic, interval blocks).
* ``operators`` - DataFrame-to-DataFrame building blocks (runs, sections, interval
  joins and remapping, cascades, exact products).
* ``plans``     - the end-to-end jobs, one module per file family.
* ``streaming`` - Structured Streaming versions of the incremental jobs.

Every job is a plain function ``job(spark, data_dir) -> DataFrame`` over the Parquet
tables in ``data_dir``; lower-level functions take and return DataFrames.
"""

__version__ = "0.1.0"
