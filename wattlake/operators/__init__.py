"""DataFrame operators: catalog mapping, joins, profiles, quality checks, dedup."""
