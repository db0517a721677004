"""Credit-risk job definitions: features, their source columns, and the models that score each population."""
