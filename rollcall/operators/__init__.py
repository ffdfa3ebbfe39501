"""DataFrame -> DataFrame operators of the cumulative activity model."""
