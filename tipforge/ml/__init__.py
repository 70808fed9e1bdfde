"""Feature encoding, regressors, model selection and explainability. All fits run as Spark jobs."""
