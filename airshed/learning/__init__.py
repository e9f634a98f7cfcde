"""Statistical models of the readings, trained and applied on Spark."""
