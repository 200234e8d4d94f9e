"""Built-in jobs over a folder of input tables, each a function of `(spark, data_dir)`.

Jobs that write data use a new folder under `spark.checkpoint.dir` and return rows read back from
it. To persist state between runs, call `postsieve.plans` with your own `Store`.

Each `*_sql` module holds DuckDB reference implementations of the exact (non-approximate) queries in
the matching module. They are not designed to scale; the tests compare them with the Spark results.
`python -m postsieve query --help` lists all queries.
"""
