"""Flight jobs: load new flights, validate existing ones and analyze the route network."""
