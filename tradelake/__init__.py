"""tradelake: sales, stock and hotel data jobs written as Spark DataFrame and SQL plans.

The package is organised by what the code is:

* ``functions``  - column expressions (calendar labels, text keys, JSON and XML helpers)
* ``operators``  - reusable DataFrame operators (numbering, top-n, reshaping, table changes,
  table contracts)
* ``sources``    - readers and writers (delimited text, XML feeds and documents, catalog tables,
  clustered layouts)
* ``plans``      - the reports and jobs composed from them, one function per job
* ``streaming``  - Structured Streaming versions of jobs that must run incrementally
"""

__version__ = "0.1.0"
