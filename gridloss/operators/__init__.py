"""DataFrame -> DataFrame operators of the grid-loss domain."""
