"""Clinical analytics on Spark: FHIR to OMOP, readmissions, penalties and risk models."""

__version__ = "0.1.0"
