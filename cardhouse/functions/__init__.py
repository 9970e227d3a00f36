"""Column expressions shared by the jobs. All are independent of the session time zone."""
