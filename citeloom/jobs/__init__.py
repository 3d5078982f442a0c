"""Review pipeline stages. Each job runs operators, writes their outputs and returns the written data."""
