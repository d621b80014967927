"""feedhouse: turn messy job-title CSV feeds into a small, queryable warehouse on Spark.

The package is organised by role:

* ``functions``  - Column -> Column expressions (text cleaning, array text, row hashes).
* ``sources``    - readers and writers: the landed-feed tables, CSV files, catalog tables.
* ``operators``  - DataFrame -> DataFrame building blocks (audit, staging, warehouse checks,
                   ids, profiling, graph and similarity analytics).
* ``plans``      - whole jobs: read the tables under a folder, run the operators, return a
                   DataFrame (one function per published query).
* ``streaming``  - Structured Streaming versions of the load and monitoring jobs.
"""

__version__ = "0.1.0"
