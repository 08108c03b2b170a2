"""Jobs: the layer loads, the full refresh and the reports, as runnable Spark plans."""
