"""DataFrame operators of the fuel-level model."""
