"""wayfarer: trip, safety and regional analytics as Spark DataFrame jobs.

The package is organised by what code does:

* ``sources``   - table schemas, readers and writers (parquet, CSV, catalog tables).
* ``functions`` - column expressions: parsing, rates, time zones, geometry tests, geocoder parsing.
* ``operators`` - DataFrame-to-DataFrame building blocks: null-aware exclusion, running
  histories, exact quantiles, spatial assignment, seeded splits, AR and ridge fits.
* ``plans``     - end-to-end jobs over the trip, accident and regional tables.
* ``streaming`` - Structured Streaming versions of the jobs that must stay current as data arrives.
"""

__version__ = "0.1.0"
