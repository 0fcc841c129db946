-- The data lines of the files that have no malformed one.
SELECT * EXCLUDE (malformed) FROM ${feed_lines} QUALIFY NOT bool_or(malformed) OVER (PARTITION BY file_name)
