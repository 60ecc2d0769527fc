"""DataFrame operators: cleaning, the star schema, marts, reports and audits."""
