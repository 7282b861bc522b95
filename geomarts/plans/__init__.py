"""Compositions of operators into marts, scheduled refreshes and named jobs."""
