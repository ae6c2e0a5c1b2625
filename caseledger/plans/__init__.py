"""Jobs: the warehouse, ingest, star loads, audits and the entry job that runs them all."""
