"""Compositions of operators: the layered model and the warehouse jobs."""
