"""Jobs that modify the warehouse: load, build, audit and refresh. Each is safe to rerun after an interruption."""
