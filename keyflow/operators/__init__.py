"""DataFrame-to-DataFrame operators: decoding, latest-per-key, joins, lists, monitoring."""
