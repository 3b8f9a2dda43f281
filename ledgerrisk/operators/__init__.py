"""DataFrame -> DataFrame operators for each stage of the risk pipeline."""
