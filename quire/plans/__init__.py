"""Reports and result-table upkeep, the named jobs over a folder of tables,
and SQL stating the expected result of the jobs the tables alone decide."""
