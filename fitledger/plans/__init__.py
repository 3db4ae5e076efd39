"""The jobs, each a function of a `Tables` mapping returning a DataFrame.

`payments`, `sessions`, `revenue`, `packages`, `schedule` and `clients` hold
reports; `quality` the integrity checks and deletes; `changes` defaults, ids
and validated appends; `ingest` the curated load and the report writer;
`generate` seeded data; `models` learned scores.  Most reports have DuckDB SQL
beside them stating the same result.
"""
