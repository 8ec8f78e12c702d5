"""Generic DataFrame operators, independent of the patient and allergy domain."""
