"""Spark jobs for line-oriented data: free text, delimited flight records and
fixed-width weather observations.

The package is organised by layer:

* ``functions``  -- column expressions (tokens, palindromes, field slicing).
* ``sources``    -- readers for line tables and text files, the key-value text
  sink and the versioned totals table.
* ``operators``  -- DataFrame-to-DataFrame building blocks (tokenize, parse,
  filter, aggregate, order, top-k, lookups, sketches).
* ``plans``      -- the jobs composed from the operators, as DataFrame
  functions and as file-to-file runs.
* ``queries``    -- the jobs as functions of ``(spark, folder)`` over a folder
  of line tables, with DuckDB SQL beside them that states their results.
* ``streaming``  -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
