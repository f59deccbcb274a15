"""One module per workload; each query is a function of (spark, root)."""
