"""Model fitting, scoring, persistence and explanation. Training itself is delegated to Spark ML."""
