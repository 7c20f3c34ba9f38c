"""DataFrame operators: typing, deduplication, identity, attribution, reports."""
