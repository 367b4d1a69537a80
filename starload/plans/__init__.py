"""The loads of the warehouse, the warehouse run and the reports on it."""
