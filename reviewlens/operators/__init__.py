"""DataFrame -> DataFrame operators: metrics, joins, set operations, matching, sentiment."""
