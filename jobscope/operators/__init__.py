"""DataFrame steps: ingest, page text, enrichment, history, star schema,
checks, selection, metrics, weekly and deep-dive analytics, graph components,
near-duplicates, skew-safe joins and the experience text model."""
