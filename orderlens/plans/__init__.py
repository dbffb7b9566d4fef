"""Compositions: the query catalog, the batch run and the jobs over a data folder."""
