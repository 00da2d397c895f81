"""Training, selection, persistence and scoring of bankruptcy classifiers with MLlib."""
