"""Jobs built from the operators: the star schema, metrics, reports, audits and refreshes."""
