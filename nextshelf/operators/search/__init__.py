"""Batch maximum inner product search (MIPS).

Searches return one row ``(query, items, scores)`` per query with at least one result. Items are
sorted by descending score, with ties broken by ascending id. No query plan materializes the full
cross product of queries and items.
"""
