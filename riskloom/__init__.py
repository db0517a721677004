"""Per-person feature engineering and credit-risk scoring on PySpark."""
