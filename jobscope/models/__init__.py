"""Models trained on questions and run history, using DataFrame features and fitted with MLlib or aggregations."""
