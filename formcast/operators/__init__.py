"""DataFrame -> DataFrame building blocks of the history, feature and model jobs."""
