"""DataFrame -> DataFrame building blocks of a propensity study."""
