"""DataFrame -> DataFrame operators of the inventory jobs."""
