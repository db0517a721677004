"""ROC AUC, fold assignment, cross-validation and monitoring reports."""
