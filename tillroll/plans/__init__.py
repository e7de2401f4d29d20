"""Layer jobs: ingest raw files, build the star schema, publish KPIs, render the report."""
