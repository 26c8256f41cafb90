"""Table builders: typed rows, star schema, marts, reports, data-quality and analytics jobs."""
