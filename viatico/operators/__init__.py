"""Generic DataFrame operators: documents, joins, quality checks and analytics."""
