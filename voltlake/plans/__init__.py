"""Layer builds and jobs; each public job takes (spark, landing_root) and returns a DataFrame."""
