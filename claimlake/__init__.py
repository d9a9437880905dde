"""claimlake: health-insurance claim lines to FHIR-style claim documents, as Spark jobs.

Sub-packages: `sources` (reading the source, the run log, the layer tables), `functions`
(column expressions), `operators` (DataFrame-to-DataFrame building blocks), `plans`
(whole jobs and the named query catalogue) and `streaming` (continuous ingest).
"""
