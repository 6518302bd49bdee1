"""Table operators: deliveries, reports, responses, threads, graphs and quality checks."""
