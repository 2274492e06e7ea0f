"""Column expressions for date arithmetic and the business rules shared by all jobs."""
