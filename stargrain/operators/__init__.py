"""DataFrame -> DataFrame building blocks of the warehouse jobs."""
