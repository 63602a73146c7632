"""Statistical estimators and ML models. All fitting uses Spark aggregations over the full input."""
