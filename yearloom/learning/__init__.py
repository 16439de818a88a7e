"""Models trained on the ensemble: classification of unrated runs, curve fitting, archetypes and imputation."""
