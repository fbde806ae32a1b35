"""Jobs that read stored tables, compose operators and publish the results."""
