"""Standard OMOP concept ids, and the FHIR codes that map to them."""

UNMAPPED = 0

MALE = 8507
FEMALE = 8532
GENDERS = {"male": MALE, "female": FEMALE}

INPATIENT = 9201
OUTPATIENT = 9202
EMERGENCY = 9203
VISIT_CLASSES = {"IMP": INPATIENT, "AMB": OUTPATIENT, "EMER": EMERGENCY}
VISIT_NAMES = {INPATIENT: "Inpatient", OUTPATIENT: "Outpatient", EMERGENCY: "Emergency"}

# Type concepts indicating that a record came from an electronic health record (EHR).
PERIOD_TYPE = 44814724
VISIT_TYPE = 44818518
CONDITION_TYPE = 32020
PROCEDURE_TYPE = 38000275
DRUG_TYPE = 38000177
OBSERVATION_TYPE = 38000280
DEATH_TYPE = 32510
