"""DataFrame-in, DataFrame-out building blocks of the recall jobs."""
