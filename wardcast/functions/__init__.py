"""Column expressions. Nothing here runs Python on the executors or depends on the session time zone."""
