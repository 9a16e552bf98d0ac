"""coursepulse: Spark jobs that turn learning-platform API responses, media event
logs and warehouse tables into validated reporting tables.

Layout:

* ``sources``    -- readers for the input tables and the landed API pages.
* ``functions``  -- column expressions (time parsing, id rules, link headers, HTML).
* ``operators``  -- reusable DataFrame operators (ordered dedup, dense ids,
                    table checks, sinks and snapshot publishing).
* ``plans``      -- the jobs: course inventory, media usage, tool placements,
                    run bookkeeping, and reports built on their tables.
* ``streaming``  -- Structured Streaming forms of the ingest and rollup jobs.
* ``entrypoints`` -- one function per job taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
