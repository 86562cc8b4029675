"""Jobs: each reads the landing tables of a folder, runs operators and returns (or writes) the result.

Every job function takes (spark, tables_dir) first, so a scheduler or a notebook
can run it against any folder holding the landing tables.
"""
