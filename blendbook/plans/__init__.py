"""Batch jobs. Each takes a session and the folder of input tables and returns its result.

Jobs that write also take `output_dir`; jobs given the same one see each other's writes. The `*_sql`
modules restate the results in plain DuckDB SQL, as a specification that the tests hold the jobs to.
"""
