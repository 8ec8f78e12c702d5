"""Schemas, line validation and reports for the patient and allergy FHIR feeds."""
