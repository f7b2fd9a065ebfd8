"""Train, tune, persist and explain churn models built on MLlib's distributed tree ensembles."""
