"""Where data comes from and goes to: landing folders, the warehouse, exports and message transports."""
