"""DataFrame-in, DataFrame-out operators: cleaning, enrichment, reports, audits, pricing, sketches."""
