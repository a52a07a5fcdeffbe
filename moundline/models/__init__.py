"""The run-value model, its evaluation and explainability tools, and other pitch models."""
