"""Relational operators the retail builders compose: keyed deduplication, ranking
over a whole table without a single-partition sort, size-checked broadcast joins,
change application and change feeds."""
