"""quarry: relational reporting and table maintenance as Spark jobs.

The package turns the everyday work of a relational reporting team into
DataFrame and Spark SQL jobs over Parquet tables:

* ``plans``      -- reports and queries, one function per job, each taking
                    ``(spark, data_dir)`` and returning a DataFrame;
* ``operators``  -- reusable building blocks: bulk changes that return the
                    affected rows, integrity rules, views and refreshes;
* ``sources``    -- reading declared tables and the catalog workspace that
                    holds written tables;
* ``functions``  -- Column expressions with SQL-standard semantics (exact
                    decimals, half-away-from-zero rounding, NULL handling);
* ``streaming``  -- Structured Streaming jobs over the booking and order feeds.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
